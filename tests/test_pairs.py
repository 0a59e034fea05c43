"""Pairs that similarities are made of."""

from pyspark.sql import functions as F

from kinoflow.operators import pairs


def test_no_task_pairs_more_than_its_share(spark, monkeypatch):
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 1000)
    rows = spark.range(200 * 30).select((F.col("id") % 200).alias("user"), (F.col("id") / 200).cast("long").alias("item"))
    for threshold in (2000, 10):  # whole groups, and groups in blocks
        made = pairs.co_pairs(rows, "user", "item", hot_threshold=threshold)
        sizes = [r["count"] for r in made.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 200 * 30 * 29 // 2
        assert max(sizes) < 6000
