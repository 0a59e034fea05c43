"""Date and time columns: strict multi-format parsing, offsets, calendar
features, spans between two times and look-back day lists.

Parsing is strict: a text that fits none of the formats gives null (never
"now" and never a rolled-over date).  Times are read in the session time
zone, which the library sets to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Layouts accepted by ``parse_time``, tried in this order: day, compact day,
# month, date-time, date-time with 'T', Chinese day, and the RFC 822 date-time
# (its leading weekday name, such as "Tue, ", is dropped before parsing).
TIME_FORMATS = ("yyyy-MM-dd", "yyyyMMdd", "yyyyMM", "yyyy-MM-dd HH:mm:ss",
                "yyyy-MM-dd'T'HH:mm:ss", "yyyy年MM月dd日", "dd MMM yyyy HH:mm:ss Z")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c, formats=TIME_FORMATS, epoch_millis: bool = True) -> Column:
    """Text as a timestamp with the first format it fits exactly; a run of
    13 digits is read as epoch milliseconds when ``epoch_millis``."""
    c = _col(c)
    c = F.regexp_replace(c, r"^[A-Za-z]{3}, ", "")
    parsed = [F.try_to_timestamp(c, F.lit(f)) for f in formats]
    if epoch_millis:
        parsed.insert(0, F.when(c.rlike(r"^[0-9]{13}$"), F.timestamp_millis(c.try_cast("long"))))
    return F.coalesce(*parsed)


def normalize_dates(df: DataFrame, col: str, out: str, out_format: str = "yyyy-MM-dd",
                    formats=TIME_FORMATS) -> DataFrame:
    """Rewrite mixed-format times of ``col`` in one ``out_format`` (null when unreadable)."""
    return df.withColumn(out, F.date_format(parse_time(col, formats), out_format))


def with_offsets(df: DataFrame, ts: str, days: int = 1, hours: int = 1, months: int = 1) -> DataFrame:
    """The time ``days`` before and after, ``hours`` before and after, and
    ``months`` before and after (calendar arithmetic, month ends clamp)."""
    t = F.col(ts)
    return df.select(
        "*", F.timestamp_add("DAY", F.lit(-days), t).alias(f"{ts}_minus_{days}d"),
        F.timestamp_add("DAY", F.lit(days), t).alias(f"{ts}_plus_{days}d"),
        F.timestamp_add("HOUR", F.lit(-hours), t).alias(f"{ts}_minus_{hours}h"),
        F.timestamp_add("HOUR", F.lit(hours), t).alias(f"{ts}_plus_{hours}h"),
        F.timestamp_add("MONTH", F.lit(-months), t).alias(f"{ts}_minus_{months}m"),
        F.timestamp_add("MONTH", F.lit(months), t).alias(f"{ts}_plus_{months}m"))


def with_calendar(df: DataFrame, ts: str) -> DataFrame:
    """Year, month, hour, the previous hour, days in the month, the end of the
    day, the first and last day of this and the previous month and the first
    day of the next month."""
    t = F.col(ts)
    d = F.to_date(t)
    first = F.trunc(d, "month")
    prev_first = F.add_months(first, -1)
    return df.select(
        "*", F.year(t).alias("year"), F.month(t).alias("month"), F.hour(t).alias("hour"),
        F.hour(F.timestamp_add("HOUR", F.lit(-1), t)).alias("previous_hour"),
        F.dayofmonth(F.last_day(d)).alias("days_in_month"),
        F.timestamp_add("SECOND", F.lit(-1), F.timestamp_add("DAY", F.lit(1), F.date_trunc("day", t)))
        .alias("end_of_day"),
        first.alias("month_first"), F.last_day(d).alias("month_last"),
        prev_first.alias("previous_month_first"), F.last_day(prev_first).alias("previous_month_last"),
        F.add_months(first, 1).alias("next_month_first"))


def with_spans(df: DataFrame, a: str, b: str, valid_days: int | None = None) -> DataFrame:
    """Between times ``a`` and ``b``: whole days b - a, rounded years
    (days / 365) and months (days / 30), the inclusive day count, the order
    (-1, 0, 1), whether both fall in the same Sunday-based week, and, with
    ``valid_days``, whether ``b`` is within that many days after ``a``."""
    da, db = F.to_date(a), F.to_date(b)
    days = F.datediff(db, da)
    out = df.select(
        "*", days.alias("days"), F.round(days / 365).cast("int").alias("years"),
        F.round(days / 30).cast("int").alias("months"),
        (F.abs(days) + 1).alias("days_inclusive"), F.signum(days).cast("int").alias("order"),
        (_week_start(da) == _week_start(db)).alias("same_week"))
    if valid_days is not None:
        out = out.withColumn("still_valid", (days >= 0) & (days <= valid_days))
    return out


def _week_start(d: Column) -> Column:
    """The Sunday that starts the week of ``d``."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def lookback_days(df: DataFrame, day: str, n: int, out: str = "lookback_day") -> DataFrame:
    """One row for each of the ``n`` days before ``day`` (``day`` excluded)."""
    back = F.explode(F.sequence(F.lit(1), F.lit(n)))
    return df.select("*", back.alias("days_back")).withColumn(
        out, F.date_format(F.date_sub(F.to_date(day), F.col("days_back")), "yyyy-MM-dd"))
