"""Rebuild and reconcile the SCD2 history from the film arrays in ``actors`` when the source feed is unavailable."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.models import (
    ACTOR_HISTORY,
    ACTOR_MODEL,
    BACKFILL_YEAR,
    FIRST_YEAR,
    QUALITY_CLASSES,
)
from dimhistory.operators.cumulative_events import compute_running_states
from dimhistory.operators.history import get_latest_elements
from dimhistory.operators.intervals import join_as_of, resolve_overlaps
from dimhistory.operators.periods import activity_flag, densify_periods
from dimhistory.operators.scd2 import scd2_from_states
from dimhistory.plans.tables import read_actor_history, read_actors


def actors_scd_from_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Rebuild each actor's SCD2 history from their latest snapshot that contains a film.

    The history runs from the first film in the array through the snapshot year and is stamped with that year.
    Duplicate elements count once. Actors with no film in any snapshot are ``bad`` and inactive for their stored years.
    """
    snapshot_year = F.col("current_year")
    snapshots = read_actors(spark, data_dir, warehouse).filter(
        snapshot_year >= first_year
    )
    credits = get_latest_elements(
        snapshots, ACTOR_MODEL, lambda film: film["year"] <= snapshot_year
    )
    states = compute_running_states(
        credits,
        replace(ACTOR_MODEL, attributes=("actor", "current_year")),
        start=first_year,
    )
    rebuilt = scd2_from_states(
        states,
        ACTOR_HISTORY,
        "year",
        "is_active",
        start=first_year,
        as_of=snapshot_year,
    )

    default_versions = snapshots.groupBy("actorid").agg(
        F.min_by("actor", snapshot_year).alias("actor"),
        F.lit(QUALITY_CLASSES.default).alias("quality_class"),
        F.lit(False).alias("is_active"),
        F.min(snapshot_year).alias("start_year"),
        F.max(snapshot_year).alias("end_year"),
        F.max(snapshot_year).alias("current_year"),
        F.count_if(F.array_min("films.year") <= snapshot_year).alias("usable_arrays"),
    )
    return rebuilt.unionByName(
        default_versions.filter("usable_arrays = 0").drop("usable_arrays")
    )


def actors_scd_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_year: int = FIRST_YEAR,
    as_of: int = BACKFILL_YEAR,
) -> DataFrame:
    """Return the actor-years through ``as_of`` where the stored history is missing or inconsistent with the films.

    Expected states come from each actor's latest array with a film in the year range, starting at the first such film.
    """
    snapshots = read_actors(spark, data_dir, warehouse)
    versions = read_actor_history(spark, data_dir, warehouse)
    model = replace(ACTOR_MODEL, attributes=())
    credits = get_latest_elements(
        snapshots, model, lambda film: film["year"].between(first_year, as_of)
    )
    expected = densify_periods(
        compute_running_states(credits, model), model.keys, "year", end=as_of
    ).select(
        "actorid",
        "year",
        F.col(model.tier).alias("expected_class"),
        activity_flag("year").alias("expected_active"),
    )
    actual = resolve_overlaps(versions.drop("actor", "current_year"), ACTOR_HISTORY)
    is_match = F.expr(
        "quality_class <=> expected_class AND is_active <=> expected_active"
    )
    compared = join_as_of(
        expected, actual, ACTOR_HISTORY, F.col("year"), hot=None
    ).select(
        "actorid",
        "year",
        F.when(F.col("start_year").isNull(), "missing")
        .when(~is_match, "differs")
        .alias("problem"),
        "expected_class",
        "expected_active",
        F.col("quality_class").alias("stored_class"),
        F.col("is_active").alias("stored_active"),
    )
    return compared.filter(F.col("problem").isNotNull())
