"""Regression tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from dimhistory.catalog import discover_jobs
from dimhistory.models import ACTOR_HISTORY, PLAYER_HISTORY, PLAYER_MODEL
from dimhistory.operators.cumulative import cumulative_backfill, cumulative_step
from dimhistory.operators.intervals import repair_intervals
from dimhistory.operators.scd2 import scd2_backfill, scd2_catch_up
from dimhistory.plans import activity, actors, feeds, players
from dimhistory.sources.inputs import (
    ACTOR_SNAPSHOTS,
    ACTOR_VERSIONS,
    PLAYER_SEASONS,
    PLAYER_SNAPSHOTS,
)
from tests.support import get_executed_plan

READ_ONLY_JOBS = sorted(
    name
    for name, job in discover_jobs().items()
    if "open_warehouse" not in job.__code__.co_names
)


@pytest.fixture(autouse=True)
def full_plan_text(settings):
    settings({"spark.sql.maxMetadataStringLength": 10_000})


def count_shuffles(df) -> int:
    return len(re.findall(r"- Exchange ", get_executed_plan(df)))


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", get_executed_plan(df)))
        )
    )


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, small_data, name
):
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop",
        get_executed_plan(discover_jobs()[name](spark, small_data)),
    )


def test_cumulative_backfill_uses_one_shuffle_and_no_join(spark, small_data):
    snapshots_df = cumulative_backfill(
        PLAYER_SEASONS.read(spark, small_data), PLAYER_MODEL, end=2022
    )
    assert count_shuffles(snapshots_df) == 1
    assert "Join" not in get_executed_plan(snapshots_df)


def test_cumulative_step_pushes_down_both_period_filters(spark, small_data):
    snapshots_df = PLAYER_SNAPSHOTS.read(spark, small_data)
    facts_df = PLAYER_SEASONS.read(spark, small_data)
    plan = get_executed_plan(
        cumulative_step(snapshots_df, facts_df, PLAYER_MODEL, 2023)
    )
    assert "EqualTo(current_season,2022)" in plan and "EqualTo(season,2023)" in plan


def test_scd2_backfill_uses_one_shuffle_and_one_sort_and_prunes_array_columns(
    spark, small_data
):
    versions_df = scd2_backfill(
        PLAYER_SNAPSHOTS.read(spark, small_data), PLAYER_HISTORY, 2021
    )
    assert count_shuffles(versions_df) == 1
    assert get_executed_plan(versions_df).count("- Sort ") == 1
    assert get_scanned_columns(versions_df) == {
        "player_name",
        "current_season",
        "scoring_class",
        "is_active",
    }


def test_multi_period_catch_up_and_repair_each_use_one_shuffle(spark, small_data):
    versions_df = ACTOR_VERSIONS.read(spark, small_data)
    snapshots_df = ACTOR_SNAPSHOTS.read(spark, small_data)
    assert (
        count_shuffles(
            scd2_catch_up(versions_df, snapshots_df, ACTOR_HISTORY, 2019, 2022)
        )
        == 1
    )
    assert count_shuffles(repair_intervals(versions_df, ACTOR_HISTORY)) == 1


@pytest.mark.parametrize("job", [actors.scd_expand_to_years, actors.actor_year_spine])
def test_dense_rows_are_generated_after_last_shuffle(spark, small_data, job):
    plan = get_executed_plan(job(spark, small_data))
    assert plan.rindex("Generate") < plan.index("Exchange")


def test_rankings_apply_top_k_limit_per_partition(spark, small_data):
    top_improvers_df = players.players_top_improvers(spark, small_data)
    assert count_shuffles(top_improvers_df) == 0
    assert get_scanned_columns(top_improvers_df) == {
        "player_name",
        "current_season",
        "season_stats",
        "pts",
    }
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(players.top_improvers_per_season(spark, small_data)),
    )


@pytest.mark.parametrize(
    "job", [feeds.records_with_actor_version, activity.user_daily_snapshots]
)
def test_running_state_jobs_avoid_collect_list(spark, small_data, job):
    assert "collect_list" not in get_executed_plan(job(spark, small_data))


def test_selecting_current_facts_prunes_unused_columns(spark, small_data):
    assert get_scanned_columns(actors.actor_year_spine(spark, small_data)) == {
        "record_id",
        "actorid",
        "filmid",
        "year",
    }
