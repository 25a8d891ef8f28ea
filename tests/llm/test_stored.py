"""Intermediate tables leave no shuffle files behind."""

import time

from dockline.llm.common import stored


def shuffled(spark) -> set[str]:
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks().mkString(" ").split()
    return {b for b in blocks if b.startswith("shuffle_")}


def test_what_was_shuffled_for_a_table_is_deleted(spark):
    before = shuffled(spark)
    rows = spark.range(1000).repartition(3).groupBy("id").count()
    assert stored(rows, "counts").count() == 1000
    rows.write.format("noop").mode("overwrite").save()
    kept = shuffled(spark) - before
    assert kept, "the setting holds for the intermediate table only"
    stored(rows, "counts")
    until = time.time() + 20
    while shuffled(spark) - before - kept and time.time() < until:
        time.sleep(0.2)
    assert not shuffled(spark) - before - kept
