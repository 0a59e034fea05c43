"""Archive of ad-exchange messages by request day, each message exactly once.

The query's checkpoint remembers the offset reached in every partition of the
topic, and the Parquet sink's log the files of finished batches, so a stop at any point
neither loses nor repeats a message.  Read the archive from its top folder, where the log is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinoflow.functions.columns import full_timestamp
from kinoflow.sources.adlog import AD_LOG_FIELDS
from kinoflow.streaming.messages import decode_values

REQUEST_TIME = [name for name, _ in AD_LOG_FIELDS].index("requestdate")


def start_message_archive(messages: DataFrame, sink_dir: str, checkpoint_dir: str,
                          interval: str | None = None) -> StreamingQuery:
    """Archive a message stream with a binary column ``value``: once over what is there, or every
    ``interval``.  Messages without a readable request time have a null day."""
    requested = F.get(F.split("line", ",", REQUEST_TIME + 2), F.lit(REQUEST_TIME))
    lines = decode_values(messages).withColumn("day", F.to_date(full_timestamp(requested)))
    writer = (lines.writeStream.format("parquet").partitionBy("day").option("path", sink_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()
