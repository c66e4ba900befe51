"""Jobs for the player model, whose grain is one fact per player and season."""

from dimhistory.plans.players.careers import (
    longest_class_streaks,
    player_comebacks,
    player_season_classes,
    player_status_counts,
)
from dimhistory.plans.players.learning import (
    player_activity_model,
    player_career_clusters,
    player_points_forecast,
)
from dimhistory.plans.players.loads import (
    players_cumulative_backfill,
    players_next_season_load,
    players_season_by_season_load,
)
from dimhistory.plans.players.report import players_load_and_report
from dimhistory.plans.players.snapshots import (
    career_totals_from_history,
    class_transition_matrix,
    players_history_unnest,
    players_latest_snapshot,
    players_top_improvers,
    season_facts_from_snapshots,
    top_improvers_per_season,
)
from dimhistory.plans.players.upkeep import (
    players_activity_repair,
    players_late_fact_restatement,
    players_snapshot_gap_fill,
    players_snapshot_retention,
    snapshot_add_column,
)
from dimhistory.plans.players.versions import (
    players_end_to_end,
    players_scd_backfill,
    players_scd_increment,
    players_season_refresh,
    snapshot_change_flags,
    snapshot_streak_ids,
)

__all__ = [
    "career_totals_from_history",
    "class_transition_matrix",
    "longest_class_streaks",
    "player_activity_model",
    "player_career_clusters",
    "player_comebacks",
    "player_points_forecast",
    "player_season_classes",
    "player_status_counts",
    "players_activity_repair",
    "players_cumulative_backfill",
    "players_end_to_end",
    "players_history_unnest",
    "players_late_fact_restatement",
    "players_latest_snapshot",
    "players_load_and_report",
    "players_next_season_load",
    "players_scd_backfill",
    "players_scd_increment",
    "players_season_by_season_load",
    "players_season_refresh",
    "players_snapshot_gap_fill",
    "players_snapshot_retention",
    "players_top_improvers",
    "season_facts_from_snapshots",
    "snapshot_add_column",
    "snapshot_change_flags",
    "snapshot_streak_ids",
    "top_improvers_per_season",
]
