"""Point-in-time and historical queries over the stored actor tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.models import ACTOR_HISTORY, AGENCY_HISTORY, QUALITY_CLASSES
from dimhistory.operators.intervals import (
    expand_to_periods,
    intersect_histories,
    resolve_overlaps,
    state_as_of,
)
from dimhistory.operators.periods import explode_periods, running_window, entity_window
from dimhistory.operators.runs import merge_runs
from dimhistory.plans.tables import read_actor_history, read_actors
from dimhistory.sources.inputs import ACTOR_AGENCY_VERSIONS


def scd_state_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = 2010,
) -> DataFrame:
    """Return each actor's version as of ``year``, omitting actors with no version valid in that year."""
    versions = state_as_of(
        read_actor_history(spark, data_dir, warehouse), ACTOR_HISTORY, year
    )
    return versions.select(
        "actorid", "actor", "quality_class", "is_active", "start_year", "end_year"
    )


def scd_expand_to_years(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Expand the SCD2 table to one row per actor and year, as a substitute for dropped snapshots."""
    versions = read_actor_history(spark, data_dir, warehouse).drop(
        "actor", "current_year"
    )
    return expand_to_periods(versions, ACTOR_HISTORY, "year").select(
        "actorid", "year", "quality_class", "is_active"
    )


def actor_history_temporal_join(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Join each actor's class and activity history to their agency and exclusivity history on overlapping years."""
    versions = read_actor_history(spark, data_dir, warehouse)
    agencies = ACTOR_AGENCY_VERSIONS.read(spark, data_dir)
    return intersect_histories(versions, ACTOR_HISTORY, agencies, AGENCY_HISTORY)


def class_population_by_year(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Count actors per quality class, and active actors, for each year in the history.

    Null and unknown labels count as other. Identical intervals are aggregated before being exploded to
    years, so the cost scales with the number of versions rather than the number of actor-years.
    """
    label = F.col("quality_class")
    conditions: dict[str, Column] = {
        **{f"{name}_actors": label == name for name in QUALITY_CLASSES.labels},
        "other_actors": label.isNull() | ~label.isin(*QUALITY_CLASSES.labels),
        "active_actors": F.col("is_active"),
    }
    versions = read_actor_history(spark, data_dir, warehouse).drop(
        "actor", "current_year"
    )
    return (
        resolve_overlaps(versions, ACTOR_HISTORY)
        .groupBy("start_year", "end_year")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn("year", explode_periods(F.col("start_year"), F.col("end_year")))
        .groupBy("year")
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def class_tenure_survival(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compute a Kaplan-Meier survival curve of actor tenure for each quality class.

    A spell is a run of consecutive years in one class. It has ``ended`` if another class follows immediately,
    and is ``censored`` if the history stops or has a gap there. Counting censored spells as ended would
    understate tenure. ``survival`` is the estimated fraction of spells that last longer than ``years``.
    """
    versions = resolve_overlaps(
        read_actor_history(spark, data_dir, warehouse).drop("actor", "current_year"),
        ACTOR_HISTORY,
    )
    spells = merge_runs(
        versions,
        ["actorid"],
        ["quality_class"],
        "start_year",
        "end_year",
        bridge_gaps=False,
    )
    next_is_adjacent = (
        F.lead("start_year")
        .over(entity_window(["actorid"], "start_year"))
        .eqNullSafe(F.col("end_year") + 1)
    )
    duration_counts = (
        spells.withColumn("followed", next_is_adjacent)
        .filter(F.col("quality_class").isin(*QUALITY_CLASSES.labels))
        .groupBy(
            "quality_class",
            (F.col("end_year") - F.col("start_year") + 1).alias("years"),
        )
        .agg(
            F.count_if("followed").alias("ended"),
            F.count_if(~F.col("followed")).alias("censored"),
        )
    )
    at_risk_window = entity_window(["quality_class"], "years").rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        running_window(["quality_class"], "years")
    )
    at_risk = F.sum(F.col("ended") + F.col("censored")).over(at_risk_window)
    return duration_counts.withColumn("at_risk", at_risk).withColumn(
        "survival", survival
    )


def distinct_snapshot_states(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Deduplicate actor snapshots on every column except the year, including the film arrays.

    Shows how much of the cumulative table is redundant.
    """
    snapshots = read_actors(spark, data_dir, warehouse)
    states = snapshots.groupBy(*snapshots.drop("current_year").columns).agg(
        F.min("current_year").alias("first_year"),
        F.max("current_year").alias("last_year"),
        F.count("*").alias("snapshots"),
    )
    return states.select(
        "actorid",
        "first_year",
        "last_year",
        "snapshots",
        F.array_size("films").alias("film_count"),
    )
