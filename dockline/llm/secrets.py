"""Secret scan with multipart credential linking.

Strong patterns are reported wherever they stand. Weak candidates (an account
name, a bare 40-character key, a service address) mean little alone. They are
reported only when the parts that complete a credential stand close by: an
identifier, a secret and the endpoint they open.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.common import read_documents

#: Strong patterns: name, pattern, group to measure, its least length, and a quick test that every text with a hit passes.
STRONG = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, r"(?i)passw|secret|token|api_?key"),
    ("access", r"AKIA[A-Z0-9]+", 0, 16, "AKIA[A-Z0-9]{12}"),
    ("hex", r"[0-9a-f]+", 0, 32, "[0-9a-f]{32}"),
]
#: Weak candidates, alike. A run of 40 characters is how cloud secret keys are written.
WEAK = [
    ("account", r"""(?i)\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 1, 3, r"(?i)user|login|client_?id|account"),
    ("key40", r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40, r"[A-Za-z0-9+/]{40}"),
    ("endpoint", r"(?i)\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3|ftp)://[^\x20\x09-\x0D\"'<>]+", 0, 8, "://"),
]
#: What each kind is a part of a credential as.
ROLE = {"access": "id", "account": "id", "assign": "secret", "hex": "secret", "key40": "secret", "endpoint": "endpoint"}
#: What must stand close to a weak candidate.
COMPLETED_BY = {"account": ["secret"], "key40": ["id"], "endpoint": ["id", "secret"]}
#: Code points between the parts of one credential, at most.
SCOPE = 300
SPAN = "array<struct<start:int,kind:int,end:int>>"


def spans(text: Column, kind: int, pattern: str, group: int, least: int, quick: str) -> Column:
    """Where a pattern matches, leftmost first and without overlap, in code points.

    The matches and the texts between them alternate, so their lengths add up to
    the positions. Matches whose measured group is too short are dropped.
    """
    match = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else match
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), match.alias("match"), measured.alias("measured"))
    length = lambda c: F.coalesce(F.length(c), F.lit(0))

    def add(state, x):
        start = state["at"] + length(x["gap"])
        end = start + length(x["match"])
        hit = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        found = F.when(length(x["measured"]) >= least, F.concat(state["found"], F.array(hit))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
    found = F.aggregate(parts, none, add)["found"]
    return F.when(text.rlike(quick), found).otherwise(F.array().cast(SPAN))


def _written(found: Column) -> Column:
    names = F.array(*[F.lit(k) for k, *_ in STRONG + WEAK])
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``id, strong, all``: the spans of each row's text as (start, kind, end), in order.

    ``kind`` counts the patterns of STRONG, then WEAK. Text without a match, an
    empty text and a null text give empty arrays. Rows equal in id and text get
    the same spans. Weak candidates are joined with their complements by cells of
    the text as wide as the scope, so no pair of parts is ever written out. A part
    is in every cell that it reaches into.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    by_kind = [spans(body, i, *rule[1:]) for i, rule in enumerate(STRONG + WEAK)]
    n = len(STRONG)
    rows = docs.select(
        F.col(f"`{doc_id}`").alias("id"),
        F.xxhash64(f"`{text}`").alias("mark"),
        F.array_sort(F.concat(*by_kind[:n])).alias("strong"),
        F.array_sort(F.concat(*by_kind[n:])).alias("weak"),
    )
    roles = F.array(*[F.lit(ROLE[k]) for k, *_ in STRONG + WEAK])
    parts = (
        rows.where(F.size("weak") > 0)
        .where(F.size("strong") + F.size("weak") > 1)
        .select("id", "mark", F.inline(F.concat("strong", "weak")))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("start") / SCOPE), F.floor(F.col("end") / SCOPE))))
    )
    held = (
        parts.groupBy("id", "mark", "cell", roles[F.col("kind")].alias("role"))
        .agg(F.min("start").alias("first"), F.max("end").alias("last"))
        .withColumn("near", F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1)))
        .select("id", "mark", F.col("near").alias("cell"), "role", "first", "last")
    )
    close = (F.col("first") - F.col("end") <= SCOPE) & (F.col("start") - F.col("last") <= SCOPE)
    met = (
        parts.where(F.col("kind") >= n)
        .join(held, ["id", "mark", "cell"])
        .where(close)
        .groupBy("id", "mark", "start", "kind", "end")
        .agg(F.collect_set("role").alias("roles"))
    )
    needed = [
        (F.col("kind") == n + i) & F.forall(F.array(*map(F.lit, COMPLETED_BY[k])), lambda r: F.array_contains("roles", r))
        for i, (k, *_) in enumerate(WEAK)
    ]
    linked = (
        met.where(reduce(Column.__or__, needed))
        .groupBy("id", "mark")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    )
    both = F.concat("strong", F.coalesce("linked", F.array().cast(SPAN)))
    return rows.drop("weak").join(linked, ["id", "mark"], "left").select("id", "strong", F.array_sort(both).alias("all"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold credentials, and where?"""
    found = find_secrets(read_documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("strong", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        F.col("id").alias("doc_id"),
        *[count(i).alias(f"n_{rule[0]}") for i, rule in enumerate(STRONG)],
        F.sha2(F.encode(_written(F.col("strong")), "UTF-8"), 256).alias("base_sha256"),
        _written(F.col("all")).alias("spans"),
    )
