"""The site action log and registered users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoflow.functions.columns import action_timestamp, full_timestamp


def timed_actions(actions: DataFrame) -> DataFrame:
    """Actions with a readable time as ``action_ts``, copies included."""
    return (actions.withColumn("action_ts", action_timestamp("action_time"))
            .filter(F.col("action_ts").isNotNull()))


def once(actions: DataFrame) -> DataFrame:
    """Rows sharing a log_id are copies, so one is kept.  Reports filter first:
    copies pass or fail a filter together, and fewer rows are shuffled."""
    return actions.dropDuplicates(["log_id"])


def parsed_actions(actions: DataFrame) -> DataFrame:
    """Every action with a readable time once."""
    return once(timed_actions(actions))


def action_quarantine(actions: DataFrame) -> DataFrame:
    """Rows that cannot be used, with the reason: unreadable time or unknown type."""
    ts = action_timestamp("action_time")
    reason = (F.when(ts.isNull(), F.lit("unreadable action_time"))
              .when(~F.col("action_type").isin(0, 1), F.lit("unknown action_type")))
    return actions.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def registered_users(users: DataFrame) -> DataFrame:
    """Users with ``regist_ts`` read strictly (null when missing or unreadable)."""
    return users.withColumn("regist_ts", full_timestamp("regist_time"))


def money_as_exact(c) -> F.Column:
    """Money as a decimal so that sums are exact and independent of order."""
    return F.col(c).cast("decimal(38,10)") if isinstance(c, str) else c.cast("decimal(38,10)")
