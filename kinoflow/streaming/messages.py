"""Message streams (Kafka topics or a text socket) as one string column.

Connection details are the caller's options (``kafka.bootstrap.servers``,
``subscribe``; or ``host``/``port``).  Kafka delivers ``value`` as bytes;
``decode_values`` turns it into text, and works the same on any frame with
a binary ``value`` column, such as recorded messages read from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def message_stream(spark: SparkSession, fmt: str, options: dict) -> DataFrame:
    """``fmt`` is ``"kafka"`` (needs the Kafka connector on the classpath) or ``"socket"``."""
    stream = spark.readStream.format(fmt).options(**options).load()
    return decode_values(stream) if fmt == "kafka" else stream.select(F.col("value").alias("line"))


def decode_values(df: DataFrame, col: str = "value", out: str = "line") -> DataFrame:
    """UTF-8 text of a binary message column."""
    return df.select(F.col(col).cast("string").alias(out))
