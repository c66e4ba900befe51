"""Analytical queries over the stored player snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.functions.arrays import array_sum, empty_if_null
from dimhistory.models import PLAYER_MODEL, PLAYERS, SCORING_CLASSES
from dimhistory.operators.history import (
    first_last_ratio,
    first_last_ratio_topk,
    recover_facts,
    unnest_history,
)
from dimhistory.operators.periods import get_latest_snapshot
from dimhistory.operators.runs import detect_changes
from dimhistory.plans.tables import read_players

IMPROVEMENT_COLUMNS = {
    "first_value": "first_season_pts",
    "last_value": "last_season_pts",
    "ratio": "diff",
}


def players_latest_snapshot(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return each player's scoring class and activity flag in the latest stored season."""
    latest_df = get_latest_snapshot(
        read_players(spark, data_dir, warehouse), "current_season"
    )
    return latest_df.select(*PLAYERS.key, "scoring_class", "is_active")


def players_history_unnest(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Explode the history arrays of all stored snapshots into one row per element."""
    return unnest_history(
        read_players(spark, data_dir, warehouse), PLAYERS.key, "season_stats"
    )


def season_facts_from_snapshots(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Recover one fact per player and season from the history arrays when the source feed is unavailable.

    Reads all snapshots, so seasons missing from the latest snapshot are still recovered.
    """
    return recover_facts(read_players(spark, data_dir, warehouse), PLAYER_MODEL)


def players_top_improvers(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    season: int = 2001,
    top: int = 5
) -> DataFrame:
    """Return the players whose points grew most from their first season to their latest, as of ``season``.

    ``diff`` is the ratio of latest-season to first-season points. Null ratios sort first.
    """
    snapshot_df = read_players(spark, data_dir, warehouse).filter(
        F.col("current_season") == season
    )
    top_improvers_df = first_last_ratio_topk(
        snapshot_df, ["player_name"], "season_stats", "pts", top
    )
    return top_improvers_df.withColumnsRenamed(IMPROVEMENT_COLUMNS)


def top_improvers_per_season(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None, top: int = 5
) -> DataFrame:
    """Rank the most improved players per season, among those who played that season and have a ratio.

    Spark applies the rank limit within each task, so no single task has to process a whole season.
    """
    active_df = read_players(spark, data_dir, warehouse).filter(
        F.col("years_since_last_season") == 0
    )
    ratios_df = first_last_ratio(active_df, "season_stats", "pts").dropna(
        subset=["first_value", "last_value"]
    )
    rank = F.row_number().over(
        Window.partitionBy("current_season").orderBy(F.desc("ratio"), "player_name")
    )
    return (
        ratios_df.select(
            "current_season", rank.alias("place"), "player_name", *IMPROVEMENT_COLUMNS
        )
        .filter(F.col("place") <= top)
        .withColumnsRenamed(IMPROVEMENT_COLUMNS)
    )


def career_totals_from_history(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compute each player's career length, scoring average and best season from the latest snapshot.

    Each row of the cumulative table holds a full career, so no facts need to be grouped or shuffled.
    """
    stats = F.col("stats")

    def sum_over_seasons(value_fn, dtype: str) -> Column:
        return array_sum(F.transform(stats, value_fn), dtype)

    total_points = sum_over_seasons(
        lambda season: season["pts"].cast("double") * season["gp"], "double"
    )
    games_with_pts = sum_over_seasons(
        lambda season: F.when(season["pts"].isNotNull(), season["gp"]), "bigint"
    )
    best_seasons = F.filter(stats, lambda season: season["pts"] == F.col("best_pts"))
    return (
        get_latest_snapshot(read_players(spark, data_dir, warehouse), "current_season")
        .withColumn("stats", F.array_compact(empty_if_null(F.col("season_stats"))))
        .withColumn("best_pts", F.array_max(stats["pts"]))
        .select(
            "player_name",
            F.array_size(stats).alias("seasons"),
            array_sum(stats["gp"], "bigint").alias("games"),
            F.try_divide(total_points, games_with_pts).alias("pts_per_game"),
            "best_pts",
            F.array_min(best_seasons["season"]).alias("best_season"),
        )
    )


def class_transition_matrix(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compute scoring class transition counts and shares for players active in two consecutive seasons."""
    active_df = read_players(spark, data_dir, warehouse).filter(
        (F.col("years_since_last_season") == 0)
        & F.col("scoring_class").isin(*SCORING_CLASSES.labels)
    )
    transitions_df = (
        detect_changes(active_df, ["player_name"], "current_season", ["scoring_class"])
        .filter(F.col("previous_period") == F.col("current_season") - 1)
        .groupBy(
            F.col("previous_scoring_class").alias("from_class"),
            F.col("scoring_class").alias("to_class"),
        )
        .agg(F.count("*").alias("moves"))
    )
    return transitions_df.withColumn(
        "share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_class"))
    )
