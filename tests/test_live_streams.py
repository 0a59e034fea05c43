"""Live totals, quality counts and message archives: any order of input, with stops and restarts,
gives what the whole table gives."""

import os

from pyspark.sql import functions as F
from kinoflow.sources.playlog import quarantined_plays
from kinoflow.streaming import topic
from kinoflow.streaming.topic import record_topic


def add_files(df, folder, count):
    df.repartition(count).write.mode("append").parquet(folder)


def test_offsets_follow_the_rows_of_each_partition(scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from kinoflow.streaming.topic import Messages, RecordedTopicReader

    values = [str(i).encode() for i in range(100)]
    pq.write_table(pa.table({"value": values}), f"{scratch}/one.parquet", row_group_size=7)
    reader = RecordedTopicReader(scratch, until=None, task_messages=30)
    parts = reader.partitions({"one.parquet": 5}, reader.latestOffset())
    assert [(p.start, p.end) for p in parts] == [(5, 35), (35, 65), (65, 95), (95, 100)]
    read = [(o.as_py(), v.as_py()) for p in [*parts, Messages("one.parquet", 3, 3)] for b in reader.read(p)
            for o, v in zip(b["offset"], b["value"])]
    assert read == list(enumerate(values))[5:]


def test_a_topic_is_read_in_small_batches(spark, scratch):
    topic.record_topic(spark.range(20000).select(F.encode(F.col("id").cast("string"), "UTF-8").alias("value")), f"{scratch}/topic", 1)
    reader = topic.RecordedTopicReader(f"{scratch}/topic", None, 100_000)
    (part,) = reader.partitions({}, reader.latestOffset())
    batches = list(reader.read(part))
    assert max(b.num_rows for b in batches) <= 4096
    assert [o for b in batches for o in b["offset"].to_pylist()] == list(range(20000))
