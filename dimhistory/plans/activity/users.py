"""Daily cumulative model of user events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.dates import to_epoch_day, from_epoch_day
from dimhistory.operators.cumulative_events import compute_running_states
from dimhistory.operators.periods import (
    activity_flag,
    densify_periods,
    explode_periods,
    last_period,
    periods_since_active,
    entity_window,
)
from dimhistory.sources.inputs import EVENTS
from dimhistory.specs import EventSpec

USER_MODEL = EventSpec(
    keys=("user_id",),
    period="day",
    payload=("day", "ts", "event_id", "value"),
    order=("ts", "event_id"),
    measure="value",
    mean="mean_value",
)


def user_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build end-of-day snapshots for each user, from their first event through the table's last day.

    History size, last event and mean value are computed as running aggregates, so no array is built.
    """
    events = _read_daily_events(spark, data_dir)
    snapshots = densify_periods(
        compute_running_states(events, USER_MODEL),
        ["user_id"],
        "day",
        end=last_period(events, "day"),
    )
    return snapshots.select(
        "user_id",
        from_epoch_day(F.col("day")).alias("snapshot_day"),
        "history_size",
        F.col("latest.event_id").alias("last_event_id"),
        "mean_value",
        periods_since_active("day").alias("days_idle"),
        activity_flag("day").alias("is_active"),
    )


def user_activity_windows(
    spark: SparkSession, data_dir: str, *, week: int = 7, month: int = 28
) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts and the cumulative user count for each day.

    On each day, a user is counted once based on their latest active day, which avoids a distinct count
    over a sliding window. Active days are aggregated by the interval in which they remain the latest,
    then exploded into calendar days.
    """
    events = _read_daily_events(spark, data_dir)
    effective_end = F.coalesce(
        F.lead("day").over(entity_window(["user_id"], "day")) - 1,
        last_period(events, "day"),
    )
    active_days = events.select("user_id", "day").distinct()
    interval_counts = (
        active_days.withColumn("through", effective_end)
        .groupBy("day", "through")
        .count()
    )

    recency = F.col("today") - F.col("day")
    windows = {"daily_users": 1, "weekly_users": week, "monthly_users": month}
    return (
        interval_counts.withColumn(
            "today", explode_periods(F.col("day"), F.col("through"))
        )
        .groupBy(from_epoch_day(F.col("today")).alias("snapshot_day"))
        .agg(
            *(
                F.sum(F.when(recency < days, F.col("count")).otherwise(0)).alias(name)
                for name, days in windows.items()
            ),
            F.sum("count").alias("known_users"),
        )
    )


def _read_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = EVENTS.read(spark, data_dir).filter(
        "user_id IS NOT NULL AND ts IS NOT NULL"
    )
    return events.withColumn("day", to_epoch_day(F.col("ts")))
