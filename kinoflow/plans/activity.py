"""Site activity reports: most active and highest-spending users, growth
between two periods, and the first week of newly registered users.

Periods are whole days with the end day included in full, compared as typed
timestamps (``start <= ts < end + 1 day``), never as text.  The activity log
is filtered and pre-aggregated per user before it meets the user table, so
the join carries one row per user, not one per action; a very active user
only adds to a partial sum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoflow.functions.columns import action_timestamp
from kinoflow.operators.topk import top_k
from kinoflow.sources import actions as A
from kinoflow.sources.tables import read_table


def _day(d: str) -> Column:
    return F.to_timestamp(F.lit(d))


def _in_period(start: str, end: str) -> Column:
    after_end = (dt.date.fromisoformat(end) + dt.timedelta(days=1)).isoformat()
    ts = F.col("action_ts")
    return (ts >= _day(start)) & (ts < _day(after_end))


def _inputs(spark: SparkSession, folder: str):
    actions = A.timed_actions(read_table(spark, folder, "user_actions"))
    users = read_table(spark, folder, "site_users")
    return actions, users


def _report(per_user: DataFrame, users: DataFrame, measure: str, k: int) -> DataFrame:
    named = per_user.join(users.select("user_id", "username"), "user_id")
    top = top_k(named, [F.col(measure).desc(), "user_id"], k)
    return top.select("user_id", "username", measure, F.col("rank").cast("int"))


def _round_money(c: Column) -> Column:
    return F.round(c, 2).cast("double")


def top_visitors(actions: DataFrame, users: DataFrame, start: str, end: str, k: int = 25) -> DataFrame:
    per_user = (A.once(actions.filter(_in_period(start, end))).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("actions")))
    return _report(per_user, users, "actions", k)


def top_spenders(actions: DataFrame, users: DataFrame, start: str, end: str, k: int = 10) -> DataFrame:
    per_user = (A.once(actions.filter(_in_period(start, end) & (F.col("action_type") == 1)))
                .groupBy("user_id")
                .agg(_round_money(F.sum(A.money_as_exact("purchase_money"))).alias("spend")))
    return _report(per_user, users, "spend", k)


def visit_growth(actions: DataFrame, users: DataFrame, current: tuple[str, str],
                 previous: tuple[str, str], k: int = 10) -> DataFrame:
    """Visits now minus visits before, in one scan with a signed count."""
    now, before = _in_period(*current), _in_period(*previous)
    per_user = (A.once(actions.filter((F.col("action_type") == 0) & (now | before)))
                .groupBy("user_id")
                .agg(F.sum(F.when(now, 1).otherwise(-1)).cast("long").alias("growth")))
    return _report(per_user, users, "growth", k)


def spend_growth(actions: DataFrame, users: DataFrame, current: tuple[str, str],
                 previous: tuple[str, str], k: int = 10) -> DataFrame:
    now, before = _in_period(*current), _in_period(*previous)
    money = A.money_as_exact("purchase_money")
    per_user = (A.once(actions.filter((F.col("action_type") == 1) & (now | before)))
                .groupBy("user_id")
                .agg(_round_money(F.coalesce(F.sum(F.when(now, money)), F.lit(0))
                                  - F.coalesce(F.sum(F.when(before, money)), F.lit(0))).alias("growth")))
    return _report(per_user, users, "growth", k)


def _first_week(actions: DataFrame, users: DataFrame, registered: tuple[str, str],
                days: int) -> DataFrame:
    """Actions of users registered in ``registered`` within ``days`` of
    registering: an equi-join on user with a range condition on time."""
    reg = A.registered_users(users).filter(_between_days("regist_ts", *registered))
    joined = actions.join(reg.select("user_id", "regist_ts"), "user_id")
    ts, r = F.col("action_ts"), F.col("regist_ts")
    return joined.filter((ts >= r) & (ts <= r + F.make_interval(days=F.lit(days))))


def _between_days(col: str, start: str, end: str) -> Column:
    after_end = (dt.date.fromisoformat(end) + dt.timedelta(days=1)).isoformat()
    return (F.col(col) >= _day(start)) & (F.col(col) < _day(after_end))


def new_user_visits(actions: DataFrame, users: DataFrame, registered: tuple[str, str],
                    days: int = 7, k: int = 10) -> DataFrame:
    week = _first_week(A.once(actions.filter(F.col("action_type") == 0)), users, registered, days)
    per_user = week.groupBy("user_id").agg(F.count(F.lit(1)).alias("visits"))
    return _report(per_user, users, "visits", k)


def new_user_spend(actions: DataFrame, users: DataFrame, registered: tuple[str, str],
                   days: int = 7, k: int = 10) -> DataFrame:
    week = _first_week(A.once(actions.filter(F.col("action_type") == 1)), users, registered, days)
    per_user = week.groupBy("user_id").agg(
        _round_money(F.sum(A.money_as_exact("purchase_money"))).alias("spend"))
    return _report(per_user, users, "spend", k)


# ---------------------------------------------------------------- jobs

JANUARY = ("2024-01-01", "2024-01-31")
FEBRUARY = ("2024-02-01", "2024-02-29")
ACTION_WINDOW = ("2024-01-01", "2024-02-29")


def active_top_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Top 25 users by actions of any type in January 2024."""
    actions, users = _inputs(spark, folder)
    return top_visitors(actions, users, *JANUARY, k=25)


def active_top_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 users by purchase amount in January 2024."""
    actions, users = _inputs(spark, folder)
    return top_spenders(actions, users, *JANUARY, k=10)


def active_visit_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 users by visit growth from January to February 2024."""
    actions, users = _inputs(spark, folder)
    return visit_growth(actions, users, FEBRUARY, JANUARY, k=10)


def active_spend_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 users by purchase growth from January to February 2024."""
    actions, users = _inputs(spark, folder)
    return spend_growth(actions, users, FEBRUARY, JANUARY, k=10)


def active_new_user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 users registered in the window by visits in their first 7 days."""
    actions, users = _inputs(spark, folder)
    return new_user_visits(actions, users, ACTION_WINDOW, days=7, k=10)


def active_new_user_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 users registered in the window by spend in their first 7 days."""
    actions, users = _inputs(spark, folder)
    return new_user_spend(actions, users, ACTION_WINDOW, days=7, k=10)


def clean_actions(actions: DataFrame, users: DataFrame) -> DataFrame:
    """One row per log_id with a readable time and a known action type; money
    is the purchase amount on purchases and 0 on visits; ``known`` tells
    whether the user is registered."""
    parsed = A.parsed_actions(actions).filter(F.col("action_type").isin(0, 1))
    known = users.select("user_id").distinct().withColumn("known", F.lit(True))
    return (parsed.join(known, "user_id", "left")
            .select("log_id", "user_id", "action_ts", "action_type",
                    F.when(F.col("action_type") == 1, F.col("purchase_money"))
                    .otherwise(F.lit(0.0)).alias("money"),
                    F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def user_activity_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed site actions of known users, each log id once; unreadable rows go to a quarantine."""
    return clean_actions(read_table(spark, folder, "user_actions"),
                         read_table(spark, folder, "site_users"))


def ingest_user_activity(spark: SparkSession, folder: str, output_path: str,
                         quarantine_path: str) -> None:
    """Write clean actions as Parquet and the unusable rows, with reasons, aside."""
    actions = read_table(spark, folder, "user_actions")
    clean_actions(actions, read_table(spark, folder, "site_users")).write.mode(
        "overwrite").parquet(output_path)
    A.action_quarantine(actions).write.mode("overwrite").parquet(quarantine_path)


def normalized_action_times(actions: DataFrame) -> DataFrame:
    """Each action's time read strictly, with day, month, previous day and month start."""
    ts = action_timestamp("action_time")
    day = F.to_date(ts)
    return actions.select(
        "log_id", "action_time", ts.alias("action_ts"),
        F.date_format(ts, "yyyyMMdd").alias("day"),
        F.date_format(ts, "yyyyMM").alias("month"),
        F.date_format(F.date_sub(day, 1), "yyyy-MM-dd").alias("prev_day"),
        F.trunc(day, "month").alias("month_start"))


def action_time_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Action times in their three text layouts read as timestamps, with day and month keys."""
    return normalized_action_times(read_table(spark, folder, "user_actions"))


def calendar_features(actions: DataFrame) -> DataFrame:
    """Year, month, hour, previous hour and month limits of every action; all
    null when its time is unreadable."""
    timed = A.once(actions).withColumn("action_ts", action_timestamp("action_time"))
    hour, day = F.hour("action_ts"), F.to_date("action_ts")
    return timed.select(
        "log_id", "user_id", "action_type", "action_ts", F.year("action_ts").alias("year"),
        F.month("action_ts").alias("month"), hour.alias("hour"), F.pmod(hour - 1, F.lit(24)).alias("prev_hour"),
        F.trunc(day, "month").alias("month_first"), F.last_day(day).alias("month_last"))


def action_calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar features of every site action, for hourly and monthly reports."""
    return calendar_features(read_table(spark, folder, "user_actions"))


def retention(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Per registration week and later week: the cohort's users with an action.

    Only users registered since the first day of the log count.  Weeks run from
    each user's own moment of registration."""
    first_day = actions.agg(F.to_date(F.min("action_ts")).alias("first_day"))  # one row
    new = A.registered_users(users).join(F.broadcast(first_day), F.col("regist_ts") >= F.col("first_day"))
    day = F.to_date("regist_ts")
    new = new.select("user_id", "regist_ts", F.date_sub(day, F.dayofweek(day) - 1).alias("cohort"))
    sizes = new.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    seconds = F.unix_timestamp("action_ts") - F.unix_timestamp("regist_ts")
    # copies of an action fall into the same week, so distinct users need no separate removal of copies
    active = (actions.join(new, "user_id").filter(seconds >= 0)
              .select("cohort", F.floor(seconds / (7 * 86400)).cast("int").alias("week"), "user_id").distinct()
              .groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active")))
    return active.join(sizes, "cohort").select(
        "cohort", "week", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


def new_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many new users of each registration week are active again in every later week."""
    return retention(*_inputs(spark, folder))
