"""Build and load ``actors_scd``, the SCD2 history of quality class and activity."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import open_warehouse
from dimhistory.models import (
    ACTOR_HISTORY,
    ACTOR_MODEL,
    ACTORS_SCD,
    BACKFILL_YEAR,
    CREDIT_FEED,
    FIRST_YEAR,
    LAST_YEAR,
)
from dimhistory.operators.cumulative_events import compute_running_states
from dimhistory.operators.feeds import get_current_facts
from dimhistory.operators.scd2 import (
    scd2_backfill,
    scd2_classify_delta,
    scd2_from_states,
)
from dimhistory.plans.actors.loads import create_actor_loader, rebuild_actors
from dimhistory.plans.facts import read_for_load
from dimhistory.plans.tables import (
    get_actor_history_table,
    open_actor_history,
    read_actor_history,
    read_actors,
)
from dimhistory.sources.frames import create_report_df
from dimhistory.sources.history_table import HistoryTable
from dimhistory.sources.inputs import ACTOR_FILMS
from dimhistory.sources.table import PeriodGapError

REQUEST_REPORT_COLUMNS = {
    "request_no": "int",
    "load_year": "int",
    "outcome": "string",
    "extended": "bigint",
    "inserted": "bigint",
    "versions": "bigint",
}


def build_versions_from_credits(
    credits: DataFrame, first_year: int, as_of: int | Column
) -> DataFrame:
    """Build the actor history directly from credits, without creating film arrays or rows for inactive years.

    The actor name is included only if ``credits`` has that column.
    """
    carried_columns = tuple(
        name for name in ACTOR_HISTORY.carried if name in credits.columns
    )
    states = compute_running_states(
        credits, replace(ACTOR_MODEL, attributes=carried_columns), start=first_year
    )
    spec = replace(ACTOR_HISTORY, carried=carried_columns)
    return scd2_from_states(
        states, spec, "year", "is_active", start=first_year, as_of=as_of
    )


def actors_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_year: int = FIRST_YEAR,
    backfill_year: int = BACKFILL_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Build ``actors`` and its SCD2 history from the raw credit feed, and return the history.

    The history is backfilled through ``backfill_year``, then loaded incrementally through ``last_year``. Each
    create, replace or upsert is a single validated write, so the job is safe to rerun after any interruption.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    snapshots = rebuild_actors(warehouse_dir, data_dir, first_year, last_year).read()
    history = HistoryTable(warehouse_dir, ACTORS_SCD, ACTOR_HISTORY)
    history.backfill(snapshots, backfill_year)
    history.load(snapshots, backfill_year + 1, last_year)
    return history.read()


def actors_yearly_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    through: int | None = None,
) -> DataFrame:
    """Incrementally refresh ``actors`` and ``actors_scd`` from the feed, and return the history.

    The latest year is reloaded if its credits have changed. Later years are loaded up to ``through``, or by
    default until a year has no credits. The job is idempotent and safe to rerun after an interruption.
    Missing tables are initialized from ``actor_snapshots`` and ``actor_versions``.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    loader = create_actor_loader(warehouse_dir, data_dir)
    history = (
        open_actor_history(warehouse_dir, data_dir)
        if loader.table.imported_partitions()
        else get_actor_history_table(warehouse_dir)
    )
    loader.refresh(history, through)
    return history.read()


def actors_scd_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_year: int = FIRST_YEAR,
    as_of: int = BACKFILL_YEAR,
) -> DataFrame:
    """Rebuild ``actors_scd`` from the credit feed through ``as_of``, and return it."""
    warehouse_dir = open_warehouse(spark, warehouse)
    feed = read_for_load(warehouse_dir, data_dir, ACTOR_FILMS, CREDIT_FEED)
    credits = get_current_facts(feed, CREDIT_FEED, ["actor", "rating"])
    history = HistoryTable(warehouse_dir, ACTORS_SCD, ACTOR_HISTORY)
    history.replace(build_versions_from_credits(credits, first_year, as_of), as_of)
    return history.read()


def scd_backfill_carried_name(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Build the SCD2 history from all stored snapshots. Each version keeps the actor name from its start year."""
    return scd2_backfill(read_actors(spark, data_dir, warehouse), ACTOR_HISTORY)


def scd_delta_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = BACKFILL_YEAR + 1,
) -> DataFrame:
    """Preview the load of ``year`` by classifying versions as historical, unchanged, changed, missing or new."""
    versions = read_actor_history(spark, data_dir, warehouse)
    snapshots = read_actors(spark, data_dir, warehouse)
    return scd2_classify_delta(versions, snapshots, ACTOR_HISTORY, year).select(
        "actorid",
        F.coalesce("stored.start_year", "incoming.start_year").alias("start_year"),
        "delta_class",
        F.col("stored.quality_class").alias("old_class"),
        F.col("stored.is_active").alias("old_active"),
        F.col("incoming.quality_class").alias("new_class"),
        F.col("incoming.is_active").alias("new_active"),
    )


def actors_scd_upsert_year(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = BACKFILL_YEAR + 1,
) -> DataFrame:
    """Upsert one year of snapshots into ``actors_scd``, and return the full table.

    Unchanged versions are extended, changed and new ones are inserted, and the rest are not modified.
    """
    return actors_scd_catch_up(
        spark, data_dir, warehouse=warehouse, first_year=year, last_year=year
    )


def actors_scd_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_year: int = BACKFILL_YEAR + 1,
    last_year: int = LAST_YEAR,
    imported_through: int = BACKFILL_YEAR,
) -> DataFrame:
    """Atomically upsert a range of years into ``actors_scd``, and return the full table.

    A missing table is initialized from ``actor_versions``, which covers the years
    through ``imported_through``. Years that are already loaded are skipped.
    """
    history = open_actor_history(
        open_warehouse(spark, warehouse), data_dir, imported_through
    )
    history.load(read_actors(spark, data_dir, warehouse), first_year, last_year)
    return history.read()


def actors_scd_restart_and_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    requests: Sequence[int] = (2019, 2020, 2020, 2022, 2021, 2022),
) -> DataFrame:
    """Process yearly load requests, which may be duplicated or out of order, and report each outcome.

    Only the next expected year is applied. Earlier years are skipped, and later ones are rejected to prevent gaps.
    Each request reopens the table and relies only on persisted state, simulating a restart.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    snapshots = read_actors(spark, data_dir, warehouse)
    counts_by_year = dict(
        snapshots.filter(F.col("current_year").isin(*requests))
        .groupBy("current_year")
        .count()
        .collect()
    )
    report_rows = []
    version_count = open_actor_history(warehouse_dir, data_dir).read().count()
    for request_no, year in enumerate(requests, start=1):
        history = open_actor_history(warehouse_dir, data_dir)
        outcome = _try_load_year(history, snapshots, year)
        extended = 0
        inserted = 0
        if outcome == "applied":
            inserted = history.read().count() - version_count
            extended = counts_by_year.get(year, 0) - inserted
            version_count += inserted
        report_rows.append(
            (request_no, year, outcome, extended, inserted, version_count)
        )
    return create_report_df(spark, report_rows, REQUEST_REPORT_COLUMNS)


def _try_load_year(history: HistoryTable, snapshots: DataFrame, year: int) -> str:
    try:
        return "applied" if history.load(snapshots, year, year) else "skipped"
    except PeriodGapError:
        return "rejected"
