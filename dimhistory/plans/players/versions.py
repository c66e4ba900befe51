"""Jobs for ``players_scd``, the SCD2 history of each player's scoring class and activity."""

from pyspark.sql import DataFrame, SparkSession

from dimhistory.folders import open_warehouse
from dimhistory.models import BACKFILL_SEASON, PLAYER_HISTORY, PLAYERS, PLAYERS_SCD
from dimhistory.operators.constraints import ConstraintViolation
from dimhistory.operators.runs import assign_streaks, detect_changes
from dimhistory.operators.scd2 import scd2_backfill, scd2_increment
from dimhistory.plans.players.loads import create_player_loader, rebuild_players
from dimhistory.plans.players.upkeep import repair_activity
from dimhistory.plans.tables import (
    EXPIRED_THROUGH,
    ACTIVITY_FLAG_LAGS,
    get_player_history_table,
    read_players,
)
from dimhistory.sources.history_table import HistoryTable
from dimhistory.sources.table import Table


def players_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    season: int = BACKFILL_SEASON + 1,
) -> DataFrame:
    """Build the SCD2 player history as of ``season`` from the raw season feed.

    Writes ``players`` through that season and ``players_scd`` through the previous one, then returns
    the history with the last season applied. Each table is created or replaced in a single validated step,
    so the job is safe to rerun after an interruption at any point.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    players = rebuild_players(warehouse_dir, data_dir, season)
    history = HistoryTable(warehouse_dir, PLAYERS_SCD, PLAYER_HISTORY)
    history.backfill(players.read(), season - 1)
    return scd2_increment(
        history.read(), players.read([season]), PLAYER_HISTORY, season
    )


def players_season_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    through: int | None = None,
) -> DataFrame:
    """Incrementally refresh ``players`` and ``players_scd`` from the feed and return the history.

    The latest season is reloaded if its facts have changed. Later seasons are added up to ``through``
    or, by default, for as long as they have facts. The job is safe to rerun, including after an interruption.
    Missing tables are initialized from ``player_snapshots``, whose lagging activity flag is repaired first.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    loader = create_player_loader(warehouse_dir, data_dir)
    history = get_player_history_table(warehouse_dir)
    if loader.table.recall(ACTIVITY_FLAG_LAGS):
        repair_activity(loader.table, history)
    loader.refresh(history, through)
    return history.read()


def players_scd_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    as_of: int = BACKFILL_SEASON,
) -> DataFrame:
    """Rebuild ``players_scd`` from the stored snapshots through ``as_of`` and return it.

    Values are used as stored, including unknown labels and nulls. The history arrays are not read. Raises
    ``ConstraintViolation`` if any snapshots have expired, because the stored history is their only record.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    if Table(warehouse_dir, PLAYERS).recall(EXPIRED_THROUGH) is not None:
        raise ConstraintViolation(
            f"{PLAYERS.name} has expired snapshots, so it cannot rebuild {PLAYERS_SCD.name}"
        )
    history = get_player_history_table(warehouse_dir)
    history.replace(
        scd2_backfill(read_players(spark, data_dir, warehouse), PLAYER_HISTORY, as_of),
        as_of,
    )
    return history.read()


def players_scd_increment(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    season: int = BACKFILL_SEASON + 1,
) -> DataFrame:
    """Return the full player history with the snapshot for ``season`` applied incrementally.

    ``players_scd`` is written as of the previous season. The increment is not persisted.
    """
    history_df = players_scd_backfill(
        spark, data_dir, warehouse=warehouse, as_of=season - 1
    )
    return scd2_increment(
        history_df, read_players(spark, data_dir, warehouse), PLAYER_HISTORY, season
    )


def snapshot_change_flags(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Flag player snapshots whose scoring class or activity changed, and include the previous values."""
    tracked_cols = PLAYER_HISTORY.tracked
    snapshots_df = read_players(spark, data_dir, warehouse).select(
        *PLAYERS.key, *tracked_cols
    )
    return detect_changes(
        snapshots_df, ["player_name"], "current_season", tracked_cols
    ).drop("previous_period")


def snapshot_streak_ids(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Assign each player snapshot to a streak of unchanged class and activity, with its position in that streak."""
    snapshots_df = read_players(spark, data_dir, warehouse)
    streaks_df = assign_streaks(
        snapshots_df, ["player_name"], "current_season", PLAYER_HISTORY.tracked
    )
    return streaks_df.select(*PLAYERS.key, "streak_identifier", "streak_row")
