"""Tests for cumulative snapshots with multiple facts per period."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from dimhistory.models import ACTOR_MODEL, ACTORS
from dimhistory.operators.cumulative_events import (
    cumulative_window_backfill,
    cumulative_window_step,
)
from dimhistory.operators.skew import HotKeys
from dimhistory.plans import actors
from dimhistory.sources.table import Table
from tests.datasets import write_tables
from tests.examples import SAMPLE_CREDITS, cast, credits
from tests.support import assert_same_rows, collect_sorted_tuples

SUMMARY_COLUMNS = (
    "actorid",
    "current_year",
    "films.filmid",
    "avg_rating",
    "quality_class",
    "is_active",
)

SKEWED_CREDITS = [
    *SAMPLE_CREDITS,
    *(
        ("Ivo", "a4", f"g{9 - n}", year, 5.0 + n / 2)
        for n, year in enumerate([2001, 2017, *[2018] * 4, 2020, 2021])
    ),
    *(("Jo", "a5", f"h{n}", 2017, 8.5) for n in range(5)),
]


def backfill(facts_df, hot_keys=None):
    return cumulative_window_backfill(
        facts_df, ACTOR_MODEL, start=2016, end=2020, hot=hot_keys
    )


def test_backfill_builds_all_snapshots(spark):
    assert collect_sorted_tuples(backfill(cast(spark)), *SUMMARY_COLUMNS) == [
        ("a1", 2016, ["f1", "f2"], 8.0, "good", True),
        ("a1", 2017, ["f1", "f2"], 8.0, "good", False),
        ("a1", 2018, ["f1", "f2"], 8.0, "good", False),
        ("a1", 2019, ["f1", "f2", "f3"], 8.5, "star", True),
        ("a1", 2020, ["f1", "f2", "f3"], 8.5, "star", False),
        ("a2", 2017, ["f4"], 7.0, "average", True),
        ("a2", 2018, ["f4", "f5"], 6.0, "bad", True),
        ("a2", 2019, ["f4", "f5", "f6"], 6.0, "bad", True),
        ("a2", 2020, ["f4", "f5", "f6", "f7"], 7.0, "average", True),
        ("a3", 2019, ["f8"], None, "bad", True),
        ("a3", 2020, ["f8"], None, "bad", False),
    ]


def test_bounds_default_to_year_range_of_facts(spark):
    assert_same_rows(
        cumulative_window_backfill(cast(spark), ACTOR_MODEL), backfill(cast(spark))
    )


def test_history_excludes_films_outside_year_range(spark):
    facts_df = credits(
        spark, [("Old", "a1", "f1", 2001, 9.0), ("Young", "a2", "f2", 2021, 9.0)]
    )
    expected = [("a1", year, [], None, "bad", False) for year in range(2016, 2021)]
    assert collect_sorted_tuples(backfill(facts_df), *SUMMARY_COLUMNS) == expected


def test_history_is_keyed_by_actor_id_not_name(spark):
    rows = [
        ("Kim", "a1", "f1", 2019, 9.0),
        ("Kim", "a2", "f2", 2020, 5.0),
        ("Kim Lee", "a1", "f3", 2020, 9.0),
    ]
    assert collect_sorted_tuples(
        backfill(credits(spark, rows)),
        "actorid",
        "current_year",
        "actor",
        "films.filmid",
    ) == [
        ("a1", 2019, "Kim", ["f1"]),
        ("a1", 2020, "Kim Lee", ["f1", "f3"]),
        ("a2", 2020, "Kim", ["f2"]),
    ]


def test_null_name_is_filled_from_later_credit(spark):
    facts_df = credits(
        spark, [(None, "a1", "f1", 2020, 9.0), ("Lu", "a1", "f2", 2023, 9.0)]
    )
    assert collect_sorted_tuples(backfill(facts_df), "actor") == [("Lu",)]


def test_hot_keys_are_split_across_tasks_without_changing_results(spark, as_if_large):
    facts_df = credits(spark, SKEWED_CREDITS)
    snapshots_df = backfill(
        facts_df, HotKeys(F.col("actorid").isin("a4", "a5"), F.lit(2))
    )
    assert_same_rows(snapshots_df, backfill(facts_df))
    hot_key_rows = collect_sorted_tuples(
        snapshots_df.withColumn("task", F.spark_partition_id()).filter(
            "actorid = 'a4'"
        ),
        "task",
        "films",
    )
    assert len({partition_id for partition_id, _ in hot_key_rows}) > 1


def test_incremental_yearly_loads_match_backfill(spark, warehouse):
    facts_df = credits(spark, SKEWED_CREDITS).filter("year >= 2016")
    incremental_table, backfill_table = (
        Table(warehouse, ACTORS.named(name)) for name in ("stepped", "rebuilt")
    )
    for year in (2016, 2017, 2018, 2018, 2019, 2020):
        incremental_table.replace_partitions(
            cumulative_window_step(
                incremental_table.read([year - 1]), facts_df, ACTOR_MODEL, year
            ),
            [year],
        )
    backfill_table.replace(backfill(facts_df))
    assert_same_rows(incremental_table.read(), backfill_table.read())


def test_backfill_and_incremental_load_store_large_film_arrays_without_truncation(
    spark, warehouse, tmp_path
):
    filmids = [f"f{index:05d}" for index in range(60_000)]
    records = [
        {
            "record_id": -index,
            "actorid": "ensemble",
            "filmid": filmid,
            "year": 2021 + index // 30_000,
        }
        for index, filmid in enumerate(filmids)
    ]
    data_dir = write_tables(tmp_path / "inputs", actor_films=records[::-1])
    table = Table(warehouse, ACTORS)
    expected = [(2021, filmids[:30_000]), (2022, filmids)]

    actors.actors_cumulative_backfill(spark, data_dir, warehouse=warehouse.path)
    assert (
        collect_sorted_tuples(table.read(), "current_year", "films.filmid") == expected
    )
    actors.actors_next_year_load(spark, data_dir, warehouse=warehouse.path, year=2022)
    assert (
        collect_sorted_tuples(table.read(), "current_year", "films.filmid") == expected
    )


def test_payload_must_include_sort_and_measure_columns():
    with pytest.raises(ValueError, match="filmid"):
        replace(ACTOR_MODEL, payload=("year", "rating"))
