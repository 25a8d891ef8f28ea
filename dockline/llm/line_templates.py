"""Line dedup with a template tree.

A line is parsed to a fixed depth: its number of words, then its leading words.
Below that, words that hold a digit are variable fields, and so is any one of
the line's four quarters. A line thus stands for four templates. A short line
has one, in which no quarter is open. Where a template recurs in enough
documents, the line is boilerplate; it stays in the first document only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.common import read_documents, stored

#: Leading words that a template never generalises.
LEADING = 3
PARTS = 4
#: A word with a digit: a number, date, address, link or identifier.
VARIABLE = r"(?<![^ \n])[^ \n0-9]*+[0-9][^ \n]*+"
#: White space within a line that isn't one plain space.
WIDE = r"[ \t\x0b\x0c\r]{2,}+|[\t\x0b\x0c\r]"


def with_templates(lines: DataFrame, min_words: int) -> DataFrame:
    """Add the hashes of each line's ``templates``, each with another quarter of its ``words`` left open.

    Lines of fewer than ``min_words`` words have one template of all their words.
    Where these are all variable, or there are none, nothing is left to compare.
    The hashes of lead and quarters are columns of their own: put together, the
    expressions fill a method that is too large for the JVM to compile.
    """
    n = F.size("words")
    start = lambda i: F.lit(LEADING + 1) + F.floor(F.greatest(n - LEADING, F.lit(0)) * i / PARTS).cast("int")
    quarters = {f"part{i}": F.xxhash64(F.slice("words", start(i), start(i + 1) - start(i))) for i in range(PARTS)}
    hashed = lines.withColumns({"lead": F.xxhash64(n, F.slice("words", 1, LEADING)), **quarters})
    each = [F.xxhash64("lead", F.lit(i), *[q for q in quarters if q != f"part{i}"]) for i in range(PARTS)]
    fixed = F.size(F.array_except("words", F.array(F.lit(""), F.lit("0")))) > 0
    whole = F.when(fixed, F.array(F.xxhash64("lead", F.lit(PARTS), *quarters)))
    return hashed.withColumn("templates", F.when(n >= min_words, F.array(*each)).otherwise(whole)).drop("lead", *quarters)


def drop_recurring_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_docs: int = 3, min_words: int = 12, min_docs_brief: int = 10
) -> DataFrame:
    """Remove lines whose template recurs in ``min_docs`` documents or more.

    The document with the smallest id keeps its line. Lines of fewer than
    ``min_words`` words must recur with all their words, numbers aside. Those of
    one or two words also recur by chance, so they must do so in
    ``min_docs_brief`` documents. Blank lines stay, and so do short ones of
    numbers only. Returns the input with its text cleaned, ``n_lines`` and
    ``n_dropped`` (replacing columns of these names).
    A null text stays null and has no lines; rows without an id lose no line;
    repeated rows lose the same lines; a text that loses all its lines is empty.
    """
    body = F.col(f"`{text}`")
    marks = F.xxhash64(body)
    plain = F.when(F.col("lines").rlike("[0-9]"), F.regexp_replace("lines", VARIABLE, "0")).otherwise(F.col("lines"))
    least = F.when(F.size("words") < LEADING, max(min_docs, min_docs_brief)).otherwise(min_docs)
    # Each step is a finished column, and the generators are outer ones: Spark would otherwise
    # compute their argument again in a filter for empty arrays.
    lines = stored(
        docs.where(body.isNotNull() & F.col(f"`{doc_id}`").isNotNull())
        .select(F.col(f"`{doc_id}`").alias("id"), marks.alias("mark"), F.regexp_replace(body, WIDE, " ").alias("lines"))
        .withColumn("lines", F.split(plain, "\n"))
        .select("id", "mark", F.posexplode_outer("lines").alias("line", "words"))
        .withColumn("words", F.split(F.trim("words"), " "))
        .transform(with_templates, min_words)
        .select("id", "mark", "line", least.alias("least"), F.explode_outer("templates").alias("template"))
        .where(F.col("template").isNotNull()),
        "lines",
    )
    # Most templates occur in one document only; one aggregate tells, and the exact count is left to the others.
    shared = lines.groupBy("template").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"), F.max("least").alias("least")
    )
    shared = shared.where((F.col("first") < F.col("last")) & (F.col("n") >= F.col("least"))).select("template", "first")
    found = stored(lines.join(shared.hint("shuffle_hash"), "template"), "shared-lines")
    recurring = (
        found.groupBy("template", "id").agg(F.max("least").alias("least"))
        .groupBy("template").agg(F.count("*").alias("n_docs"), F.max("least").alias("least"))
        .where(F.col("n_docs") >= F.col("least"))
    )
    dropped = (
        found.where(F.col("first") < F.col("id"))
        .join(recurring, "template", "left_semi")
        .groupBy("id", "mark")
        .agg(F.collect_set("line").alias("gone"))
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{doc_id}`").alias("id"), marks.alias("mark"))
    body = F.col(f"row.`{text}`")
    gone = F.coalesce("gone", F.array().cast("array<int>"))
    kept = F.filter(F.split(body, "\n"), lambda _, i: ~F.array_contains(gone, i))
    new = {"n_lines": F.regexp_count(body, F.lit("\n")) + 1, "n_dropped": F.size(gone)}
    same = [F.col(f"row.`{c}`") for c in docs.columns if c != text and c.lower() not in new]
    cleaned = F.when(F.size(gone) > 0, F.array_join(kept, "\n")).otherwise(body)
    return rows.join(dropped, ["id", "mark"], "left").select(
        *same, cleaned.alias(text), *[F.when(body.isNull(), 0).otherwise(v).alias(k) for k, v in new.items()]
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")
