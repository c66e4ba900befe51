"""Backfill and incrementally load ``players``, the cumulative table with one row per player and season."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import Folder, open_warehouse
from dimhistory.functions.arrays import join_with_commas, last_element
from dimhistory.models import PLAYER_MODEL, PLAYERS, SEASON_FACTS, SEASON_FEED
from dimhistory.operators.cumulative import (
    cumulative_backfill,
    cumulative_step,
    prepare_cumulative_step,
)
from dimhistory.operators.feeds import get_current_facts
from dimhistory.operators.periods import last_period
from dimhistory.operators.skew import repartition_by_key
from dimhistory.plans.facts import read_for_load
from dimhistory.plans.loader import SnapshotLoader
from dimhistory.plans.tables import ACTIVITY_FLAG_LAGS, open_players
from dimhistory.sources.inputs import PLAYER_SEASONS
from dimhistory.sources.table import EntityClusteredLayout, Table


def write_players(
    warehouse_dir: Folder, feed: DataFrame, last_season: int | Column
) -> Table:
    facts = repartition_by_key(
        get_current_facts(feed, SEASON_FEED, PLAYER_MODEL.fact_columns),
        PLAYER_MODEL.keys,
        feed.count(),
    )
    players_table = Table(warehouse_dir, PLAYERS)
    players_table.replace(
        cumulative_backfill(facts, PLAYER_MODEL, end=last_season),
        layout=EntityClusteredLayout(),
    )
    return players_table


def rebuild_players(
    warehouse_dir: Folder, data_dir: str, last_season: int | None = None
) -> Table:
    """Create or replace ``players`` from the feed, quarantining incomplete rows."""
    feed = read_for_load(warehouse_dir, data_dir, PLAYER_SEASONS, SEASON_FEED)
    # Season is part of the fact key, so the latest season can be read without deduplicating the feed.
    end_season = last_period(feed, "season") if last_season is None else last_season
    return write_players(warehouse_dir, feed, end_season)


def create_player_loader(warehouse_dir: Folder, data_dir: str) -> SnapshotLoader:
    players_table = open_players(warehouse_dir, data_dir)
    feed = read_for_load(warehouse_dir, data_dir, PLAYER_SEASONS, SEASON_FEED)
    return SnapshotLoader(
        players_table, feed, SEASON_FEED, PLAYER_MODEL, cumulative_step
    )


def players_cumulative_backfill(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Overwrite ``players`` with snapshots for all seasons, backfilled from the feed in one job.

    Returns every stored snapshot, with its history summarized as the seasons played and the latest stats.
    """
    players_table = rebuild_players(open_warehouse(spark, warehouse), data_dir)
    latest_stats = last_element(F.col("season_stats"))
    return players_table.read().select(
        "player_name",
        "current_season",
        *PLAYER_MODEL.attributes,
        join_with_commas(F.col("season_stats.season")).alias("seasons"),
        *(
            latest_stats[name].alias(f"last_{name}")
            for name in ("gp", "pts", "reb", "ast")
        ),
        "scoring_class",
        "years_since_last_season",
        "is_active",
    )


def players_next_season_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Incrementally load one season into ``players``, reading only the previous season's partition.

    If the table does not exist, it is initialized from ``player_snapshots``. ``season`` defaults to the
    one after the latest stored season, or to the feed's first; passing a stored season reloads it.
    Returns that season's snapshot.
    """
    loader = create_player_loader(open_warehouse(spark, warehouse), data_dir)
    loaded_season = loader.load(season)
    return loader.table.read([loaded_season]).select(
        "player_name",
        *PLAYER_MODEL.attributes,
        F.array_size("season_stats.season").alias("history_size"),
        last_element(F.col("season_stats.season")).alias("last_season"),
        last_element(F.col("season_stats.pts")).alias("last_pts"),
        "scoring_class",
        "years_since_last_season",
        "is_active",
        "current_season",
    )


def players_season_by_season_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    lagged: bool = True,
) -> DataFrame:
    """Load ``players`` one season at a time, resuming from the first season not yet stored.

    Each season is fully committed before the next starts, so an interruption loses at most one season of
    work. The feed is first staged in season partitions to avoid rescanning it at each step. With ``lagged``,
    ``is_active`` indicates whether the player played the previous season. Returns the full table.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    players_table = Table(warehouse_dir, PLAYERS)
    players_table.create()
    feed = read_for_load(warehouse_dir, data_dir, PLAYER_SEASONS, SEASON_FEED)
    facts_table = Table(warehouse_dir, SEASON_FACTS)
    facts_table.replace(facts_table.clustered(get_current_facts(feed, SEASON_FEED)))

    if seasons := facts_table.partitions():
        next_season = players_table.period_to_load()
        step = prepare_cumulative_step(PLAYER_MODEL, lagged=lagged)
        for season in range(
            seasons[0] if next_season is None else next_season, seasons[-1] + 1
        ):
            snapshot = step(
                players_table.read([season - 1]), facts_table.read([season]), season
            )
            players_table.replace_partitions(
                snapshot,
                [season],
                **{
                    ACTIVITY_FLAG_LAGS: lagged
                    or players_table.recall(ACTIVITY_FLAG_LAGS, False)
                },
            )

    return players_table.read().select(
        "player_name",
        "current_season",
        F.array_size("season_stats.season").alias("history_size"),
        "scoring_class",
        "years_since_last_season",
        "is_active",
    )
