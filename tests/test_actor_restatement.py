"""Tests for restating stored film arrays with late-arriving and corrected credits. All actors and films are fictional."""

from datetime import datetime

import pytest

from dimhistory.models import ACTORS
from dimhistory.operators.constraints import ConstraintViolation
from dimhistory.plans import actors
from dimhistory.plans.tables import get_actor_history_table, open_actors
from dimhistory.sources.table import Table
from tests.datasets import write_tables
from tests.support import (
    assert_same_rows,
    stop_before_publishing,
    collect_sorted_tuples,
)

ORIGINAL_CREDITS = [
    ("a", "moved", 2016, 9),
    ("b", "rerated", 2018, 9),
    ("c", "sound", 2015, 7),
    ("d", "again", 2014, 5),
]
LATE_CREDITS = [
    ("a", "moved", 2017, 9),
    ("b", "rerated", 2018, 5),
    ("d", "again", 2014, 5),
    ("e", "missed", 2018, 8),
]


def feed(folder, original_credits, late_credits=()):
    columns = ("actorid", "filmid", "year", "rating")
    dated_credits = [(credit, 2018) for credit in original_credits] + [
        (credit, 2020) for credit in late_credits
    ]
    records = [
        dict(
            zip(columns, credit),
            record_id=record_id,
            recorded_at=datetime(recorded_year, 6, 1),
        )
        for record_id, (credit, recorded_year) in enumerate(dated_credits)
    ]
    return write_tables(folder, actor_films=records)


def test_adds_revises_and_removes_snapshots_without_rewriting_other_partitions(
    spark, warehouse, tmp_path
):
    report_df = actors.actors_late_credit_restatement(
        spark, feed(tmp_path, ORIGINAL_CREDITS, LATE_CREDITS), warehouse=warehouse.path
    )
    assert collect_sorted_tuples(report_df) == [
        ("a", 2016, "removed", 1, "star", None, None),
        ("a", 2017, "revised", 1, "star", 1, "star"),
        ("a", 2018, "revised", 1, "star", 1, "star"),
        ("b", 2018, "revised", 1, "star", 1, "bad"),
        ("e", 2018, "added", None, None, 1, "good"),
    ]
    table = Table(warehouse, ACTORS)
    unchanged_parts = (
        table.past_version(1).parts.items() & table.version().parts.items()
    )
    assert sorted(year for _, year in unchanged_parts) == [2014, 2015]


def test_restatement_matches_rebuild_and_rerun_is_noop(spark, awkward_data, warehouse):
    actors.actors_late_credit_restatement(spark, awkward_data, warehouse=warehouse.path)
    actors.actors_cumulative_backfill(
        spark, awkward_data, warehouse=(warehouse / "rebuilt").path, last_year=2018
    )
    table = Table(warehouse, ACTORS)
    assert_same_rows(table.read(), Table(warehouse / "rebuilt", ACTORS).read())

    version_before_rerun = table.version()
    assert actors.actors_late_credit_restatement(
        spark, awkward_data, warehouse=warehouse.path
    ).isEmpty()
    assert table.version() == version_before_rerun


def test_both_tables_match_rebuild_from_same_first_year_after_crash_recovery(
    spark, warehouse, tmp_path
):
    year_range = {"first_year": 2015, "last_year": 2018}
    actors.actors_end_to_end(
        spark,
        feed(tmp_path / "early", ORIGINAL_CREDITS),
        warehouse=warehouse.path,
        **year_range
    )
    full_data_dir = feed(tmp_path / "whole", ORIGINAL_CREDITS, LATE_CREDITS)
    with stop_before_publishing(3):
        actors.actors_late_credit_restatement(
            spark, full_data_dir, warehouse=warehouse.path
        )
    assert get_actor_history_table(warehouse).loaded_through() == 2015

    actors.actors_late_credit_restatement(
        spark, full_data_dir, warehouse=warehouse.path
    )
    history_df = actors.actors_yearly_refresh(
        spark, full_data_dir, warehouse=warehouse.path
    )
    expected_df = actors.actors_end_to_end(
        spark, full_data_dir, warehouse=(warehouse / "rebuilt").path, **year_range
    )
    assert_same_rows(history_df.drop("current_year"), expected_df.drop("current_year"))
    assert_same_rows(
        Table(warehouse, ACTORS).read(), Table(warehouse / "rebuilt", ACTORS).read()
    )


def test_rejects_imported_table_without_modifying_it(spark, awkward_data, warehouse):
    table = open_actors(warehouse, awkward_data)
    with pytest.raises(ConstraintViolation, match="imported"):
        actors.actors_late_credit_restatement(
            spark, awkward_data, warehouse=warehouse.path
        )
    assert table.version().number == 1
