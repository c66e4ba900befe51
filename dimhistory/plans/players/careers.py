"""Career analytics computed directly from the season facts, without building snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.measures import classify_tiers
from dimhistory.models import SCORING_CLASSES
from dimhistory.operators.periods import (
    global_running_window,
    explode_periods,
    entity_window,
)
from dimhistory.operators.runs import detect_changes, merge_runs
from dimhistory.plans.facts import season_facts


def player_season_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a scoring class to each player-season. Thresholds are exclusive, and missing points map to ``bad``."""
    scoring_class = classify_tiers(F.col("pts"), SCORING_CLASSES)
    return (
        season_facts(spark, data_dir, "pts")
        .drop("record_id")
        .withColumn("scoring_class", scoring_class)
    )


def player_comebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a player's first season after a gap with their last season before it."""
    classes = player_season_classes(spark, data_dir)
    changes = detect_changes(
        classes, ["player_name"], "season", ["pts", "scoring_class"]
    )
    return changes.select(
        "player_name",
        F.col("season").alias("return_season"),
        (F.col("season") - F.col("previous_period") - 1).alias("idle_seasons"),
        F.col("previous_pts").alias("pts_before"),
        F.col("pts").alias("pts_after"),
        F.col("previous_scoring_class").alias("class_before"),
        F.col("scoring_class").alias("class_after"),
    ).filter(F.col("idle_seasons") > 0)


def longest_class_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest streak of consecutive played seasons per player and class, taking the earliest on a tie.

    ``streaks`` is the player's total number of streaks in that class.
    """
    season_intervals = player_season_classes(spark, data_dir).select(
        "player_name",
        "scoring_class",
        F.col("season").alias("start_season"),
        F.col("season").alias("end_season"),
    )
    streaks = merge_runs(
        season_intervals,
        ["player_name"],
        ["scoring_class"],
        "start_season",
        "end_season",
        bridge_gaps=False,
    )
    longest_streak = F.min(
        F.struct((-F.col("run_rows")).alias("shortness"), "start_season", "end_season")
    )
    return (
        streaks.groupBy("player_name", "scoring_class")
        .agg(longest_streak.alias("longest"), F.count("*").cast("int").alias("streaks"))
        .select(
            "player_name",
            "scoring_class",
            "longest.start_season",
            "longest.end_season",
            (F.col("longest.end_season") - F.col("longest.start_season") + 1).alias(
                "seasons"
            ),
            "streaks",
        )
    )


def player_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth accounting by season: counts of new, retained, returning, churned and still inactive players.

    Only active players are counted from the facts. Inactive counts are derived by subtraction after
    aggregating to one row per season.
    """
    seasons_since_previous = F.col("season") - F.lag("season").over(
        entity_window(["player_name"], "season")
    )
    season_counts = (
        season_facts(spark, data_dir)
        .withColumn("since", seasons_since_previous)
        .groupBy(F.col("season").alias("played"))
        .agg(
            F.count_if(F.col("since").isNull()).alias("new_players"),
            F.count_if(F.col("since") == 1).alias("continuing"),
            F.count_if(F.col("since") > 1).alias("returned"),
        )
    )
    count_cols = ["new_players", "continuing", "returned"]
    dense_counts = (
        season_counts.withColumn(
            "through",
            F.coalesce(
                F.lead("played").over(global_running_window("played")) - 1, "played"
            ),
        )
        .withColumn("season", explode_periods(F.col("played"), F.col("through")))
        .withColumns(
            {
                name: F.when(F.col("season") == F.col("played"), F.col(name)).otherwise(
                    0
                )
                for name in count_cols
            }
        )
    )
    active_count = F.col("new_players") + F.col("continuing") + F.col("returned")
    churned_count = F.lag(active_count, default=0).over(
        global_running_window("season")
    ) - F.col("continuing")
    cumulative_count = F.sum("new_players").over(global_running_window("season"))
    return dense_counts.select(
        "season",
        *count_cols,
        churned_count.alias("just_left"),
        (cumulative_count - active_count - churned_count).alias("still_idle")
    )
