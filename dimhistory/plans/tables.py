"""Accessors for the four warehouse tables of the player and actor models.

Jobs that modify a table use ``open_*``, which imports it from the input if it does not exist. Imported
tables accept any class label, because legacy data contains unknown labels. Tables created with constraints
keep them. Read-only jobs use ``read_*``, which reads the warehouse table or falls back to the input.
In both cases, actors erased from the warehouse are filtered out of the input.
"""

from pyspark.sql import DataFrame, SparkSession

from dimhistory.folders import Folder
from dimhistory.models import (
    ACTOR_HISTORY,
    ACTORS,
    ACTORS_SCD,
    BACKFILL_YEAR,
    PLAYER_HISTORY,
    PLAYERS,
    PLAYERS_SCD,
)
from dimhistory.operators.periods import get_period_bounds
from dimhistory.plans.erased import exclude_erased_actors
from dimhistory.sources.history_table import HistoryTable
from dimhistory.sources.inputs import (
    ACTOR_SNAPSHOTS,
    ACTOR_VERSIONS,
    PLAYER_SNAPSHOTS,
    InputTable,
)
from dimhistory.sources.table import Table

# Table properties of ``players``: whether its activity flag may lag, and the last season with expired snapshots.
ACTIVITY_FLAG_LAGS = "flag_lags"
EXPIRED_THROUGH = "expired_through"


def open_players(warehouse_dir: Folder, data_dir: str) -> Table:
    players = Table(warehouse_dir, PLAYERS.with_any_labels())
    players.import_once(
        PLAYER_SNAPSHOTS.read(warehouse_dir.spark, data_dir),
        **{ACTIVITY_FLAG_LAGS: True},
    )
    return players


def open_actors(warehouse_dir: Folder, data_dir: str) -> Table:
    actors = Table(warehouse_dir, ACTORS.with_any_labels())
    if not actors.exists():
        actors.copy_from(
            exclude_erased_actors(
                warehouse_dir, ACTOR_SNAPSHOTS.read(warehouse_dir.spark, data_dir)
            )
        )
    return actors


def get_player_history_table(warehouse_dir: Folder) -> HistoryTable:
    return HistoryTable(warehouse_dir, PLAYERS_SCD.with_any_labels(), PLAYER_HISTORY)


def get_actor_history_table(warehouse_dir: Folder) -> HistoryTable:
    return HistoryTable(warehouse_dir, ACTORS_SCD.with_any_labels(), ACTOR_HISTORY)


def open_actor_history(
    warehouse_dir: Folder, data_dir: str, imported_through: int | None = None
) -> HistoryTable:
    """Open the actor history table, importing ``actor_versions`` if it does not exist.

    The import is marked as loaded through ``imported_through``, which defaults to its latest load year.
    """
    history = get_actor_history_table(warehouse_dir)
    if not history.table.exists():
        versions_df = ACTOR_VERSIONS.read(warehouse_dir.spark, data_dir)
        loaded_through = (
            get_last_loaded_year(versions_df)
            if imported_through is None
            else imported_through
        )
        history.import_once(
            exclude_erased_actors(warehouse_dir, versions_df), loaded_through
        )
    return history


def get_last_loaded_year(versions_df: DataFrame) -> int:
    max_year = get_period_bounds(versions_df, ACTOR_HISTORY.stamp)[1]
    return BACKFILL_YEAR if max_year is None else max_year


def read_players(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> DataFrame:
    return _read_table_or_input(
        spark, data_dir, warehouse, PLAYERS.name, PLAYER_SNAPSHOTS
    )


def read_actors(spark: SparkSession, data_dir: str, warehouse: str | None) -> DataFrame:
    return _read_table_or_input(
        spark, data_dir, warehouse, ACTORS.name, ACTOR_SNAPSHOTS
    )


def read_actor_history(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> DataFrame:
    return _read_table_or_input(
        spark, data_dir, warehouse, ACTORS_SCD.name, ACTOR_VERSIONS
    )


def _read_table_or_input(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None,
    name: str,
    source: InputTable,
) -> DataFrame:
    if not warehouse:
        return source.read(spark, data_dir)
    warehouse_dir = Folder(spark, warehouse)
    if (table := Table.open(warehouse_dir, name)).exists():
        return table.read().select(*source.columns)
    return exclude_erased_actors(warehouse_dir, source.read(spark, data_dir))
