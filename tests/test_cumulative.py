"""Tests for cumulative snapshots of periodic facts, using a small player dataset with hand-computed results."""

import pytest
from pyspark.errors import SparkRuntimeException

from dimhistory.models import PLAYER_MODEL, PLAYERS
from dimhistory.operators.cumulative import (
    cumulative_backfill,
    cumulative_step,
    rebuild_missing_snapshots,
)
from dimhistory.operators.history import (
    audit_continuity,
    first_last_ratio_topk,
    unnest_history,
)
from dimhistory.operators.periods import get_latest_snapshot
from dimhistory.sources.frames import create_empty_df
from tests.examples import create_sample_seasons, seasons
from tests.support import assert_same_rows, collect_sorted_tuples

SUMMARY_COLUMNS = (
    "player_name",
    "current_season",
    "season_stats.season",
    "college",
    "scoring_class",
    "years_since_last_season",
    "is_active",
)

# Each row holds the SUMMARY_COLUMNS values followed by the lagged is_active flag.
EXPECTED_SNAPSHOTS = [
    ("Ana", 1999, [1999], "North", "bad", 0, True, True),
    ("Ana", 2000, [1999, 2000], "North", "average", 0, True, True),
    ("Ana", 2001, [1999, 2000, 2001], "South", "good", 0, True, True),
    ("Ana", 2002, [1999, 2000, 2001, 2002], "South", "star", 0, True, True),
    ("Bo", 1999, [1999], "East", "star", 0, True, True),
    ("Bo", 2000, [1999], "East", "star", 1, False, True),
    ("Bo", 2001, [1999], "East", "star", 2, False, False),
    ("Bo", 2002, [1999, 2002], "East", "star", 0, True, False),
    ("Cy", 2000, [2000], None, "bad", 0, True, True),
    ("Cy", 2001, [2000, 2001], None, "average", 0, True, True),
    ("Cy", 2002, [2000, 2001], None, "average", 1, False, True),
    ("Di", 2001, [2001], "West", "bad", 0, True, True),
    ("Di", 2002, [2001, 2002], "West", "bad", 0, True, True),
    ("Ed", 2002, [2002], None, "good", 0, True, True),
]


@pytest.fixture(scope="module")
def snapshots(spark):
    return cumulative_backfill(create_sample_seasons(spark), PLAYER_MODEL)


def test_backfill_builds_all_snapshots(snapshots):
    assert dict(snapshots.dtypes) == PLAYERS.columns
    assert collect_sorted_tuples(snapshots, *SUMMARY_COLUMNS) == [
        row[:-1] for row in EXPECTED_SNAPSHOTS
    ]


def test_lagged_flag_reflects_previous_season(spark):
    lagged_df = cumulative_backfill(
        create_sample_seasons(spark), PLAYER_MODEL, lagged=True
    )
    assert collect_sorted_tuples(lagged_df, *SUMMARY_COLUMNS) == [
        (*row[:-2], row[-1]) for row in EXPECTED_SNAPSHOTS
    ]


def test_bounded_backfill_retains_full_history(spark):
    latest_df = cumulative_backfill(
        create_sample_seasons(spark), PLAYER_MODEL, start=2002, end=2002, lagged=True
    )
    assert collect_sorted_tuples(latest_df, *SUMMARY_COLUMNS) == [
        (*row[:-2], row[-1]) for row in EXPECTED_SNAPSHOTS if row[1] == 2002
    ]


@pytest.mark.parametrize("lagged", [False, True])
def test_incremental_steps_match_backfill(spark, lagged):
    facts_df = create_sample_seasons(spark)
    all_snapshots_df = snapshot_df = create_empty_df(spark, PLAYERS.columns)
    for season in range(1999, 2003):
        snapshot_df = cumulative_step(
            snapshot_df, facts_df, PLAYER_MODEL, season, lagged=lagged
        )
        all_snapshots_df = all_snapshots_df.unionByName(snapshot_df)
    assert_same_rows(
        all_snapshots_df, cumulative_backfill(facts_df, PLAYER_MODEL, lagged=lagged)
    )


def test_season_without_facts_carries_all_players_forward(spark, snapshots):
    next_snapshot_df = cumulative_step(
        snapshots, create_sample_seasons(spark), PLAYER_MODEL, 2003
    )
    assert collect_sorted_tuples(next_snapshot_df, *SUMMARY_COLUMNS) == [
        (name, 2003, history, college, scoring_class, years_inactive + 1, False)
        for name, season, history, college, scoring_class, years_inactive, *_ in EXPECTED_SNAPSHOTS
        if season == 2002
    ]


def test_null_points_set_class_to_bad_instead_of_carrying_it_forward(spark):
    facts_df = seasons(spark, [("Flo", 1999, 21.0, None), ("Flo", 2000, None, None)])
    snapshots_df = cumulative_backfill(facts_df, PLAYER_MODEL)
    assert collect_sorted_tuples(snapshots_df, "current_season", "scoring_class") == [
        (1999, "star"),
        (2000, "bad"),
    ]
    assert collect_sorted_tuples(
        cumulative_step(snapshots_df, facts_df, PLAYER_MODEL, 2000), "scoring_class"
    ) == [("bad",)]


def test_backfill_fails_on_duplicate_fact_key(spark):
    facts_df = seasons(spark, [("Flo", 1999, 21.0, None), ("Flo", 1999, 5.0, None)])
    with pytest.raises(SparkRuntimeException, match=r"repeated key: \{Flo, 1999\}"):
        cumulative_backfill(facts_df, PLAYER_MODEL).count()


def test_empty_input_returns_empty_df_with_full_schema(spark):
    snapshots_df = cumulative_backfill(seasons(spark, []), PLAYER_MODEL)
    assert dict(snapshots_df.dtypes) == PLAYERS.columns
    assert snapshots_df.isEmpty()


def test_unnesting_latest_snapshot_recovers_facts(spark, snapshots):
    assert unnest_history(snapshots, ["player_name"], "season_stats").count() == 24
    unnested_df = unnest_history(
        get_latest_snapshot(snapshots, "current_season"),
        ["player_name"],
        "season_stats",
    )
    assert_same_rows(
        unnested_df.drop("ordinal"),
        create_sample_seasons(spark).select("player_name", *PLAYER_MODEL.payload),
    )


def test_null_ratios_rank_first_and_zero_denominator_returns_zero(snapshots):
    ranked_df = first_last_ratio_topk(
        snapshots.filter("current_season = 2001"),
        ["player_name"],
        "season_stats",
        "pts",
        5,
    )
    assert [tuple(row) for row in ranked_df.collect()] == [
        ("Di", None, None, None),
        ("Ana", 10.0, 20.0, 2.0),
        ("Bo", 21.0, 21.0, 1.0),
        ("Cy", 0.0, 12.0, 0.0),
    ]


def test_rebuilt_missing_snapshots_match_originals(snapshots):
    missing_predicate = "(player_name, current_season) IN (('Ana', 2000), ('Bo', 2000), ('Bo', 2001), ('Cy', 2002))"
    assert_same_rows(
        rebuild_missing_snapshots(
            snapshots.filter(f"NOT {missing_predicate}"), PLAYER_MODEL
        ),
        snapshots.filter(missing_predicate),
    )


def test_backfilled_snapshots_pass_continuity_audit(snapshots):
    assert audit_continuity(snapshots, PLAYER_MODEL).isEmpty()
