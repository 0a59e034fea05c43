"""Recorded message topics as a stream with offsets.

A recorded topic is a folder of Parquet files with a binary column ``value``.  Each
file is one partition of the topic, and a message's offset is its row number
there.  Files that are added later are new partitions.  As with a live
topic, a query's checkpoint holds the next offset of each partition, so
streaming code can be run and tested on recordings without a broker.

The folder is opened with PyArrow: a local or mounted path, or a URI that PyArrow knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Messages that a task holds at once.
BATCH = 4096
# Bytes of a row group: a task that starts inside one reads it from its beginning.
ROW_GROUP = 2 ** 24


@dataclass
class Messages(InputPartition):
    """The messages of one partition from offset ``start`` up to ``end``."""
    partition: str
    start: int
    end: int


class RecordedTopicReader(DataSourceStreamReader):
    def __init__(self, path: str, until: int | None, task_messages: int):
        self.path, self.until, self.task_messages = path, until, task_messages

    def _files(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path) if ":" in self.path else (fs.LocalFileSystem(), self.path)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files, folder = self._files()
        ends = {}
        for info in files.get_file_info(fs.FileSelector(folder)):
            if info.base_name.endswith(".parquet"):
                with files.open_input_file(info.path) as file:
                    rows = pq.ParquetFile(file).metadata.num_rows
                ends[info.base_name] = rows if self.until is None else min(rows, self.until)
        return ends

    def partitions(self, start: dict, end: dict) -> list[Messages]:
        return [Messages(name, first, min(first + self.task_messages, last)) for name, last in sorted(end.items())
                for first in range(start.get(name, 0), last, self.task_messages)]

    def read(self, partition: Messages) -> Iterator[pa.RecordBatch]:
        files, folder = self._files()
        with files.open_input_file(f"{folder}/{partition.partition}") as file:
            # pages are read as they are needed, not a row group at once
            topic, offset = pq.ParquetFile(file, buffer_size=2 ** 20, pre_buffer=False), 0
            for group in range(topic.num_row_groups):
                rows = topic.metadata.row_group(group).num_rows
                if offset < partition.end and offset + rows > partition.start:
                    place = offset
                    for batch in topic.iter_batches(BATCH, row_groups=[group], columns=["value"], use_threads=False):
                        skip = max(0, partition.start - place)
                        some = batch.slice(skip, max(0, partition.end - place - skip))
                        if some.num_rows:
                            first = place + skip
                            yield pa.RecordBatch.from_pydict({
                                "partition": pa.array([partition.partition] * some.num_rows),
                                "offset": pa.array(range(first, first + some.num_rows), pa.int64()),
                                "value": some["value"].cast(pa.binary())})
                        place += batch.num_rows
                offset += rows


class RecordedTopic(DataSource):
    """Options: ``path``; ``until``, an offset at which every partition ends for now; and
    ``taskMessages``, the most messages that one task reads."""

    @classmethod
    def name(cls) -> str:
        return "recorded_topic"

    def schema(self) -> str:
        return "partition string, offset long, value binary"

    def streamReader(self, schema) -> RecordedTopicReader:
        until = self.options.get("until")
        return RecordedTopicReader(self.options["path"], None if until is None else int(until),
                                   int(self.options.get("taskMessages", 100_000)))


def record_topic(messages: DataFrame, path: str, partitions: int) -> None:
    """Record a binary column ``value`` as a topic of ``partitions`` partitions."""
    messages.select("value").repartition(partitions).write.option("parquet.block.size", ROW_GROUP).parquet(path)


def recorded_topic(spark: SparkSession, path: str, until: int | None = None) -> DataFrame:
    """The stream of a recorded topic's messages: ``partition``, ``offset`` and ``value``."""
    spark.dataSource.register(RecordedTopic)
    reader = spark.readStream.format("recorded_topic").option("path", path)
    return (reader if until is None else reader.option("until", until)).load()
