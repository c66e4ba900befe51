"""Maintenance jobs for the actor SCD2 history: rollback, repair, migration and restatement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import Folder, materialize, open_warehouse
from dimhistory.models import (
    ACTOR_HISTORY,
    ACTORS_SCD,
    BACKFILL_YEAR,
    CREDIT_FEED,
    FIRST_LOAD_AT,
    FIRST_YEAR,
    LAST_YEAR,
)
from dimhistory.operators.feeds import get_current_facts, recorded_before
from dimhistory.operators.intervals import (
    apply_version_changes,
    is_valid_interval,
    repair_intervals,
    roll_back,
    diff_versions,
)
from dimhistory.operators.skew import lookup_join, bloom_filter_by_keys
from dimhistory.plans.actors.exports import write_sorted_versions
from dimhistory.plans.actors.versions import build_versions_from_credits
from dimhistory.plans.erased import exclude_erased_actors
from dimhistory.plans.tables import (
    get_actor_history_table,
    get_last_loaded_year,
    open_actor_history,
    open_actors,
    read_actor_history,
)
from dimhistory.sources.inputs import ACTOR_FILMS
from dimhistory.sources.table import Table

CLASS_HISTORY = ACTORS_SCD.named("actor_classes_scd").without_column("actor")
BAD_VERSIONS = ACTORS_SCD.named("actors_scd_bad_intervals").with_any_labels()


def scd_rollback(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = 2010,
) -> DataFrame:
    """Roll ``actors_scd`` back to ``year`` so that later years can be reloaded.

    A missing table is initialized from ``actor_versions``. Returns the full table.
    """
    history = open_actor_history(open_warehouse(spark, warehouse), data_dir)
    history.roll_back(year)
    return history.read()


def scd_merge_adjacent_versions(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Repair ``actors_scd`` by trimming overlaps and merging adjacent versions with the same tracked values.

    A missing table is initialized with a repaired copy of ``actor_versions``. Versions with invalid
    intervals are quarantined in ``actors_scd_bad_intervals``. Returns the versions with a ``pieces`` column.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    versions = read_actor_history(spark, data_dir, warehouse)
    history = get_actor_history_table(warehouse_dir)
    loaded_through = (
        get_last_loaded_year(versions)
        if history.loaded_through() is None
        else history.loaded_through()
    )
    repaired = materialize(_repair_versions(warehouse_dir, versions, loaded_through))
    history.replace(repaired, loaded_through)
    return repaired.drop(ACTOR_HISTORY.stamp)


def actors_history_takeover(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    imported_through: int = BACKFILL_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Migrate a legacy actor history: repair it, load it through ``last_year``, and return the stored table.

    Both tables are first copied to the warehouse. The legacy history is trusted only through ``imported_through``;
    later years are loaded atomically from ``actors``. After an interruption, a rerun resumes the remaining stages.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    history = open_actor_history(warehouse_dir, data_dir, imported_through)
    actors = open_actors(warehouse_dir, data_dir)
    if not history.table.recall("repaired"):
        repaired = _repair_versions(warehouse_dir, history.read(), imported_through)
        history.replace(
            roll_back(repaired, ACTOR_HISTORY, imported_through),
            imported_through,
            repaired=True,
        )
    history.load(actors.read(), imported_through + 1, last_year)
    return write_sorted_versions(warehouse_dir, history.read())


def actors_scd_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_load_at: str = FIRST_LOAD_AT,
    first_year: int = FIRST_YEAR,
    as_of: int = BACKFILL_YEAR,
) -> DataFrame:
    """Restate ``actor_classes_scd`` for late-arriving and corrected credits, and return the changes.

    A missing table is first built from the rows recorded before ``first_load_at``. Only actors with
    later records are recomputed. Their stale versions are deleted and the new ones inserted in a
    single write, and the result matches a full rebuild.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    feed = exclude_erased_actors(warehouse_dir, ACTOR_FILMS.read(spark, data_dir))
    in_initial_load = recorded_before(CREDIT_FEED, first_load_at)
    history = Table(warehouse_dir, CLASS_HISTORY)
    if not history.exists():
        initial_credits = get_current_facts(
            feed.filter(in_initial_load), CREDIT_FEED, ["rating"]
        )
        history.replace(build_versions_from_credits(initial_credits, first_year, as_of))

    # Include records for years after as_of: a correction may move a credit out of the history's range.
    affected_keys = materialize(
        feed.filter(~in_initial_load).select("actorid").distinct()
    )
    credits = get_current_facts(
        bloom_filter_by_keys(feed, affected_keys, ["actorid"]), CREDIT_FEED, ["rating"]
    )
    rebuilt = build_versions_from_credits(
        lookup_join(credits, affected_keys, ["actorid"], "left_semi"), first_year, as_of
    )
    changes = materialize(
        diff_versions(
            lookup_join(history.read(), affected_keys, ["actorid"], "left_semi"),
            rebuilt,
        )
    )
    if not changes.isEmpty():
        history.replace(apply_version_changes(history.read(), changes, ACTOR_HISTORY))
    return changes.select(
        "actorid", "start_year", "outcome", "end_year", "quality_class", "is_active"
    )


def _repair_versions(
    warehouse_dir: Folder, versions: DataFrame, loaded_through: int
) -> DataFrame:
    """Quarantine versions with invalid intervals. Repair and restamp the rest so the next load can extend them."""
    quarantine = Table(warehouse_dir, BAD_VERSIONS)
    quarantine.append(
        versions.filter(~is_valid_interval(ACTOR_HISTORY)).join(
            quarantine.read(), list(BAD_VERSIONS.key), "left_anti"
        )
    )
    return repair_intervals(versions, ACTOR_HISTORY).withColumn(
        ACTOR_HISTORY.stamp, F.lit(loaded_through)
    )
