"""SCD Type 2 tests with hand-computed expected results."""

import pytest
from pyspark.errors import SparkRuntimeException

from dimhistory import Scd2Spec
from dimhistory.folders import materialize
from dimhistory.models import ACTOR_HISTORY, ACTOR_MODEL, PLAYER_HISTORY, PLAYER_MODEL
from dimhistory.operators.cumulative import cumulative_backfill
from dimhistory.operators.cumulative_events import cumulative_window_backfill
from dimhistory.operators.intervals import audit_intervals, resolve_overlaps
from dimhistory.operators.scd2 import (
    scd2_backfill,
    scd2_catch_up,
    scd2_classify_delta,
    scd2_increment,
    scd2_upsert_step,
)
from dimhistory.plans.actors.versions import build_versions_from_credits
from tests.examples import cast, create_sample_seasons
from tests.support import assert_same_rows, create_df, collect_sorted_tuples

PLAYER_VERSIONS = [
    ("Ana", "bad", True, 1999, 1999, 2002),
    ("Ana", "average", True, 2000, 2000, 2002),
    ("Ana", "good", True, 2001, 2001, 2002),
    ("Ana", "star", True, 2002, 2002, 2002),
    ("Bo", "star", True, 1999, 1999, 2002),
    ("Bo", "star", False, 2000, 2001, 2002),
    ("Bo", "star", True, 2002, 2002, 2002),
    ("Cy", "bad", True, 2000, 2000, 2002),
    ("Cy", "average", True, 2001, 2001, 2002),
    ("Cy", "average", False, 2002, 2002, 2002),
    ("Di", "bad", True, 2001, 2002, 2002),
    ("Ed", "good", True, 2002, 2002, 2002),
]

ACTOR_VERSIONS = [
    ("Fay", "a1", "good", True, 2016, 2016, 2018),
    ("Fay", "a1", "good", False, 2017, 2018, 2018),
    ("Fay", "a1", "star", True, 2019, 2019, 2019),
    ("Fay", "a1", "star", False, 2020, 2020, 2020),
    ("Gus", "a2", "average", True, 2017, 2017, 2018),
    ("Gus", "a2", "bad", True, 2018, 2019, 2019),
    ("Gus", "a2", "average", True, 2020, 2020, 2020),
    ("Hal", "a3", "bad", True, 2019, 2019, 2019),
    ("Hal", "a3", "bad", False, 2020, 2020, 2020),
]

SCD2_SPEC = Scd2Spec(
    keys=("id",), period="period", tracked=("value",), carried=("name",)
)
SNAPSHOT_SCHEMA = "name string, id int, value string, period int"
VERSION_SCHEMA = "name string, id int, value string, start_period int, end_period int, loaded_period int"


@pytest.fixture(scope="module")
def players(spark):
    return materialize(cumulative_backfill(create_sample_seasons(spark), PLAYER_MODEL))


@pytest.fixture(scope="module")
def actors(spark):
    return materialize(cumulative_window_backfill(cast(spark), ACTOR_MODEL))


def test_backfill(players):
    assert_same_rows(scd2_backfill(players, PLAYER_HISTORY), PLAYER_VERSIONS)


def test_increment_extends_unchanged_versions_and_detects_activity_only_changes(
    players,
):
    existing_df = scd2_backfill(players, PLAYER_HISTORY, 2001)
    assert_same_rows(
        scd2_increment(existing_df, players, PLAYER_HISTORY, 2002), PLAYER_VERSIONS
    )


def test_classify_delta(players):
    classified_df = scd2_classify_delta(
        scd2_backfill(players, PLAYER_HISTORY, 2001), players, PLAYER_HISTORY, 2002
    )
    assert classified_df.filter("delta_class = 'historical'").count() == 4
    assert collect_sorted_tuples(
        classified_df.filter("delta_class <> 'historical'"),
        "player_name",
        "delta_class",
    ) == [
        ("Ana", "changed"),
        ("Bo", "changed"),
        ("Cy", "changed"),
        ("Di", "unchanged"),
        ("Ed", "new"),
    ]


def test_catch_up_sets_loaded_period_only_on_upserted_rows(actors):
    caught_up_df = scd2_catch_up(
        scd2_backfill(actors, ACTOR_HISTORY, 2018), actors, ACTOR_HISTORY, 2019, 2020
    )
    assert_same_rows(caught_up_df, ACTOR_VERSIONS)
    assert audit_intervals(caught_up_df, ACTOR_HISTORY).isEmpty()


def test_sequential_yearly_upserts(actors):
    versions_df = scd2_backfill(actors, ACTOR_HISTORY, 2018)
    for year in (2019, 2020):
        versions_df = materialize(
            scd2_upsert_step(versions_df, actors, ACTOR_HISTORY, year)
        )
    assert_same_rows(versions_df, ACTOR_VERSIONS)


def test_versions_from_sparse_states_match_dense_backfill(spark, actors):
    assert_same_rows(
        build_versions_from_credits(cast(spark), 2016, 2020),
        scd2_backfill(actors, ACTOR_HISTORY, 2020),
    )


def test_change_detection_is_null_safe(spark):
    snapshots_df = create_df(
        spark,
        SNAPSHOT_SCHEMA,
        [("n", 1, "A", 1), ("n", 1, None, 2), ("n", 1, None, 3), ("n", 1, "A", 4)],
    )
    versions_df = scd2_backfill(snapshots_df, SCD2_SPEC)
    assert collect_sorted_tuples(
        versions_df, "start_period", "end_period", "value"
    ) == [(1, 1, "A"), (2, 3, None), (4, 4, "A")]


def test_untracked_column_change_creates_no_version_in_any_load_strategy(spark):
    snapshots_df = create_df(
        spark, SNAPSHOT_SCHEMA, [("before", 1, "A", 1), ("after", 1, "A", 2)]
    )
    existing_df = scd2_backfill(snapshots_df, SCD2_SPEC, 1)
    expected = [("before", 1, "A", 1, 2, 2)]
    assert collect_sorted_tuples(scd2_backfill(snapshots_df, SCD2_SPEC)) == expected
    assert (
        collect_sorted_tuples(scd2_increment(existing_df, snapshots_df, SCD2_SPEC, 2))
        == expected
    )
    assert (
        collect_sorted_tuples(scd2_upsert_step(existing_df, snapshots_df, SCD2_SPEC, 2))
        == expected
    )
    assert (
        collect_sorted_tuples(scd2_catch_up(existing_df, snapshots_df, SCD2_SPEC, 2, 2))
        == expected
    )


def test_backfill_spans_missing_period_but_catch_up_leaves_gap(spark):
    snapshots_df = create_df(
        spark, SNAPSHOT_SCHEMA, [("n", 1, "A", 1), ("n", 1, "A", 3)]
    )
    assert collect_sorted_tuples(
        scd2_backfill(snapshots_df, SCD2_SPEC), "start_period", "end_period"
    ) == [(1, 3)]
    caught_up_df = scd2_catch_up(
        scd2_backfill(snapshots_df, SCD2_SPEC, 1), snapshots_df, SCD2_SPEC, 2, 3
    )
    assert collect_sorted_tuples(caught_up_df, "start_period", "end_period") == [
        (1, 1),
        (3, 3),
    ]


def test_open_version_without_snapshot_is_retained(spark):
    existing_df = create_df(spark, VERSION_SCHEMA, [("n", 1, "A", 1, 2, 2)])
    empty_df = create_df(spark, SNAPSHOT_SCHEMA, [])
    assert collect_sorted_tuples(
        scd2_increment(existing_df, empty_df, SCD2_SPEC, 3)
    ) == [("n", 1, "A", 1, 2, 3)]
    assert collect_sorted_tuples(
        scd2_upsert_step(existing_df, empty_df, SCD2_SPEC, 3)
    ) == [("n", 1, "A", 1, 2, 2)]


def test_version_key_conflict_keeps_existing_values_and_updates_end_period(spark):
    existing_df = create_df(spark, VERSION_SCHEMA, [("stored", 1, "A", 3, None, 2)])
    snapshots_df = create_df(
        spark, SNAPSHOT_SCHEMA, [("new", 1, "B", 3), ("new", 1, "A", 4)]
    )
    assert collect_sorted_tuples(
        scd2_catch_up(existing_df, snapshots_df, SCD2_SPEC, 3, 4)
    ) == [("stored", 1, "A", 3, 4, 4)]


def test_load_fails_on_duplicate_snapshots(spark):
    existing_df = create_df(spark, VERSION_SCHEMA, [("n", 1, "A", 1, 2, 2)])
    duplicates_df = create_df(spark, SNAPSHOT_SCHEMA, [("n", 1, "A", 3)] * 2)
    for result_df in (
        scd2_upsert_step(existing_df, duplicates_df, SCD2_SPEC, 3),
        scd2_catch_up(existing_df, duplicates_df, SCD2_SPEC, 3, 4),
    ):
        with pytest.raises(SparkRuntimeException, match="repeated key"):
            result_df.collect()


def test_resolve_overlaps_splits_versions_around_nested_intervals(spark):
    nested_versions = [
        ("n", 1, "outer", 1, 9, 9),
        ("n", 1, "middle", 2, 6, 9),
        ("n", 1, "inner", 4, 4, 9),
    ]
    assert collect_sorted_tuples(
        resolve_overlaps(create_df(spark, VERSION_SCHEMA, nested_versions), SCD2_SPEC),
        "start_period",
        "end_period",
        "value",
    ) == [
        (1, 1, "outer"),
        (2, 3, "middle"),
        (4, 4, "inner"),
        (5, 6, "middle"),
        (7, 9, "outer"),
    ]


def test_catch_up_extends_future_open_version_using_sequential_upserts_only_for_its_entity(
    spark, monkeypatch
):
    spec = Scd2Spec(keys=("id",), period="period", tracked=("value",))
    existing_rows = [
        ("odd", "A", 2010, 2018, 2018),
        ("odd", "A", 2023, 2018, 2018),
        ("sound", "A", 2010, 2018, 2018),
    ]
    existing_df = create_df(
        spark,
        "id string, value string, start_period int, end_period int, loaded_period int",
        existing_rows,
    )
    snapshot_rows = [
        (key, "A", year) for key in ("odd", "sound") for year in range(2019, 2023)
    ]
    fallback_ids = set()

    def spy_upsert_step(versions_df, *args):
        fallback_ids.update(row.id for row in versions_df.collect())
        return scd2_upsert_step(versions_df, *args)

    monkeypatch.setattr("dimhistory.operators.scd2.scd2_upsert_step", spy_upsert_step)
    caught_up_df = scd2_catch_up(
        existing_df,
        create_df(spark, "id string, value string, period int", snapshot_rows),
        spec,
        2019,
        2022,
    )
    assert collect_sorted_tuples(caught_up_df) == [
        existing_rows[0],
        ("odd", "A", 2023, 2022, 2022),
        ("sound", "A", 2010, 2022, 2022),
    ]
    assert fallback_ids == {"odd"}
