"""Build a per-player report from the newly loaded tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.folders import open_warehouse
from dimhistory.models import BACKFILL_SEASON, PLAYER_HISTORY, PLAYERS, PLAYERS_SCD
from dimhistory.operators.history import (
    first_last_ratio,
    first_last_ratio_topk,
    unnest_history,
)
from dimhistory.plans.players.loads import rebuild_players
from dimhistory.sources.history_table import HistoryTable
from dimhistory.sources.table import Table

PLAYER_KEY = ["player_name"]


def players_load_and_report(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    load: bool = True,
    season: int = BACKFILL_SEASON + 1,
    ranked_season: int = 2001,
    top: int = 5,
) -> DataFrame:
    """Backfill ``players`` through ``season`` and ``players_scd`` through the previous season, then report on both.

    Each row has the player's class and activity in ``season``, their history element and SCD version counts,
    their points growth ratio as of ``ranked_season``, and their rank if within ``top``. With ``load=False``,
    the existing tables are read without being rebuilt.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    players_table = Table(warehouse_dir, PLAYERS)
    history_table = HistoryTable(warehouse_dir, PLAYERS_SCD, PLAYER_HISTORY)
    if load:
        rebuild_players(warehouse_dir, data_dir, season)
        history_table.backfill(players_table.read(), season - 1)

    element_counts = (
        unnest_history(players_table.read(), PLAYER_KEY, "season_stats")
        .groupBy(*PLAYER_KEY)
        .agg(F.count("*").alias("elements"))
    )
    version_counts = (
        history_table.read().groupBy(*PLAYER_KEY).agg(F.count("*").alias("versions"))
    )
    ranking_snapshot = players_table.read([ranked_season])
    growth_ratios = first_last_ratio(ranking_snapshot, "season_stats", "pts").select(
        *PLAYER_KEY, F.col("ratio").alias("diff")
    )
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_first("ratio"), *PLAYER_KEY))
    top_ranks = first_last_ratio_topk(
        ranking_snapshot, PLAYER_KEY, "season_stats", "pts", top
    ).select(*PLAYER_KEY, rank.alias("place"))

    report = players_table.read([season])
    for metric_df in (
        element_counts,
        version_counts,
        growth_ratios,
        F.broadcast(top_ranks),
    ):
        report = report.join(metric_df, PLAYER_KEY, "left")
    return report.select(
        *PLAYER_KEY,
        "scoring_class",
        "is_active",
        F.zeroifnull("elements").alias("history_rows"),
        F.zeroifnull("versions").alias("versions"),
        "diff",
        "place",
    )
