"""Audit primary keys, labels, validity intervals and load status."""

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import Folder, open_warehouse
from dimhistory.functions.conditions import is_unknown_label
from dimhistory.models import (
    ACTOR_HISTORY,
    ACTOR_MODEL,
    ACTORS,
    ACTORS_SCD,
    PLAYER_MODEL,
    PLAYERS,
    SEASON_FACTS,
)
from dimhistory.operators.constraints import (
    ConstraintViolation,
    find_primary_key_violations,
)
from dimhistory.operators.cumulative_events import audit_derived_columns
from dimhistory.operators.history import audit_continuity
from dimhistory.operators.intervals import audit_intervals
from dimhistory.operators.runs import detect_changes
from dimhistory.plans.erased import exclude_erased_actors
from dimhistory.plans.tables import read_actor_history, read_actors, read_players
from dimhistory.sources.inputs import (
    ACTOR_FILMS,
    ACTOR_SNAPSHOTS,
    ACTOR_VERSIONS,
    PLAYER_SEASONS,
    PLAYER_SNAPSHOTS,
    InputTable,
)
from dimhistory.sources.table import Table
from dimhistory.specs import TableSpec

log = logging.getLogger(__name__)

LABELLED_TABLES = (
    (PLAYER_SNAPSHOTS, PLAYERS),
    (ACTOR_SNAPSHOTS, ACTORS),
    (ACTOR_VERSIONS, ACTORS_SCD),
)

# (input table, entity column, period column)
LOADED_TABLES = (
    (PLAYER_SEASONS, "player_name", "season"),
    (ACTOR_FILMS, "actorid", "year"),
    (PLAYER_SNAPSHOTS, "player_name", "current_season"),
    (ACTOR_SNAPSHOTS, "actorid", "current_year"),
    (ACTOR_VERSIONS, "actorid", "current_year"),
)


def primary_key_violations(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return the null and duplicate primary keys in the raw season feed.

    The feed is also imported into ``checked_player_seasons`` if it has no violations.
    ``record_count`` distinguishes corrections from exact duplicates.
    """
    _try_import_input(
        open_warehouse(spark, warehouse), data_dir, PLAYER_SEASONS, SEASON_FACTS
    )
    record_count = F.count_distinct("record_id").alias("record_count")
    return find_primary_key_violations(
        PLAYER_SEASONS.read(spark, data_dir), SEASON_FACTS.key, record_count
    )


def class_label_violations(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return the rows in ``LABELLED_TABLES`` whose non-null class does not exactly match an allowed label.

    Each table is also imported into ``checked_<table>`` if all its labels are valid.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    reports = []
    for source, spec in LABELLED_TABLES:
        _try_import_input(warehouse_dir, data_dir, source, replace(spec, key=()))
        for column, labels in spec.labels.items():
            violations = source.read(spark, data_dir).filter(
                is_unknown_label(column, labels)
            )
            reports.append(violations.select(F.lit(source.name), *spec.key, column))
    return reduce(DataFrame.union, reports).toDF(
        "table_name", "entity", "period", "label"
    )


def table_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input table's row count, entity count, first and last period, and number of missing periods."""
    reports = [
        _summarize_load_status(
            source.name, source.read(spark, data_dir), entity_col, period_col
        )
        for source, entity_col, period_col in LOADED_TABLES
    ]
    return reduce(DataFrame.unionByName, reports)


def scd_interval_audit(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Report ``actor_versions`` issues that key checks miss: invalid intervals, overlaps, gaps and redundant splits."""
    violations = audit_intervals(
        read_actor_history(spark, data_dir, warehouse), ACTOR_HISTORY
    )
    return violations.select("actorid", "start_year", "end_year", "problem")


def scd_change_causes(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Count each year's new versions in ``actor_versions`` by what changed from the previous version.

    A tracked column that triggers most versions on its own is a candidate for a separate table.
    """
    stored = read_actor_history(spark, data_dir, warehouse)
    versions = detect_changes(stored, ["actorid"], "start_year", ACTOR_HISTORY.tracked)
    has_previous = F.col("previous_period").isNotNull()
    same_class = F.col("quality_class").eqNullSafe(F.col("previous_quality_class"))
    same_activity = F.col("is_active").eqNullSafe(F.col("previous_is_active"))
    causes = {
        "new_actor": ~has_previous,
        "class_only": has_previous & ~same_class & same_activity,
        "activity_only": has_previous & same_class & ~same_activity,
        "class_and_activity": has_previous & ~same_class & ~same_activity,
        "nothing_tracked": has_previous & same_class & same_activity,
    }
    return versions.groupBy("start_year").agg(
        *(F.count_if(condition).alias(name) for name, condition in causes.items())
    )


def snapshot_continuity_audit(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Report missing seasons, rewritten histories and incorrect inactivity counters in ``player_snapshots``."""
    return audit_continuity(read_players(spark, data_dir, warehouse), PLAYER_MODEL)


def actor_snapshot_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Report ``actor_snapshots`` rows whose average rating, class or activity is inconsistent with their films."""
    return audit_derived_columns(
        read_actors(spark, data_dir, warehouse), ACTOR_MODEL, tolerance
    )


def _try_import_input(
    warehouse_dir: Folder, data_dir: str, source: InputTable, spec: TableSpec
) -> None:
    """Copy an input into a table with constraints, logging the violation if the write is rejected."""
    df = exclude_erased_actors(
        warehouse_dir, source.read(warehouse_dir.spark, data_dir)
    )
    try:
        Table(warehouse_dir, spec.named(f"checked_{source.name}")).copy_from(df)
    except ConstraintViolation as exc:
        log.warning("write refused: %s", exc)


def _summarize_load_status(
    table_name: str, df: DataFrame, entity_col: str, period_col: str
) -> DataFrame:
    # Two single-column scans with map-side aggregation are cheaper than two distinct counts over one scan.
    entities = df.select(entity_col).distinct()
    period_counts = df.groupBy(period_col).count()
    first_period = F.min(period_col)
    last_period = F.max(period_col)
    return period_counts.unionByName(entities, allowMissingColumns=True).agg(
        F.lit(table_name).alias("table_name"),
        F.zeroifnull(F.sum("count")).alias("row_count"),
        F.count(entity_col).alias("entities"),
        first_period.alias("first_period"),
        last_period.alias("last_period"),
        (last_period.cast("bigint") - first_period + 1 - F.count(period_col)).alias(
            "missing_periods"
        ),
    )
