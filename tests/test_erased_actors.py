"""Erasure applies to the tables of all batch jobs in a warehouse and persists across later loads. All actors are synthetic."""

from datetime import datetime

import pytest

from dimhistory.plans import actors, feeds
from dimhistory.plans.erased import (
    ERASED_ACTORS,
    record_erased_actors,
    exclude_erased_actors,
)
from dimhistory.sources.table import Table
from tests.datasets import write_tables
from tests.support import create_df, collect_sorted_tuples


@pytest.fixture
def data_dir(spark, tmp_path):
    actor_rows = [{"actorid": actorid} for actorid in ("gone", "stays")]
    credits = [
        actor | {"filmid": str(year), "year": year}
        for actor in actor_rows
        for year in (2022, 2023, None)
    ]
    return write_tables(
        tmp_path,
        actor_films=[
            dict(row, record_id=index, recorded_at=datetime(2024, 1, 1))
            for index, row in enumerate(credits)
        ],
        actor_snapshots=[actor | {"current_year": 2022} for actor in actor_rows],
        actor_versions=[
            actor | {"start_year": 2021, "end_year": 2021, "current_year": 2021}
            for actor in actor_rows
        ],
        actor_agency_versions=[actor | {"start_year": 2021} for actor in actor_rows],
        erasure_requests=actor_rows[:1],
    )


def collect_actor_ids_by_table(warehouse):
    tables = {name: Table.open(warehouse, name).read() for name in warehouse.names()}
    return {
        name: {row.actorid for row in df.collect()}
        for name, df in tables.items()
        if "actorid" in df.columns
    }


def test_erasure_applies_to_all_tables_and_persists_across_loads(
    spark, data_dir, warehouse
):
    for job in (
        actors.actors_end_to_end,
        feeds.film_dimension_load,
        actors.actor_erasure,
    ):
        job(spark, data_dir, warehouse=warehouse.path)
    ids_after_erasure = collect_actor_ids_by_table(warehouse)
    assert ids_after_erasure.keys() >= {
        "actors",
        "actors_scd",
        "actor_film_bridge",
        "actor_films_incomplete",
    }
    assert ids_after_erasure == dict.fromkeys(ids_after_erasure, {"stays"})

    for job in (
        actors.actors_late_credit_restatement,
        actors.actors_yearly_refresh,
        feeds.film_dimension_load,
    ):
        job(spark, data_dir, warehouse=warehouse.path)
    assert collect_actor_ids_by_table(warehouse) == ids_after_erasure


def test_tables_created_after_erasure_exclude_erased_actor(spark, data_dir, warehouse):
    for job in (
        actors.actor_erasure,
        actors.actors_yearly_refresh,
        feeds.fact_feeds_landing,
        feeds.credits_upsert,
    ):
        job(spark, data_dir, warehouse=warehouse.path)
    ids_by_table = collect_actor_ids_by_table(warehouse)
    assert ids_by_table.keys() >= {
        "actors",
        "actors_scd",
        "actor_films_incomplete",
        "credits",
        "merged_credits",
    }
    assert ids_by_table == dict.fromkeys(ids_by_table, {"stays"})


def test_erasure_does_not_warn_about_purged_directories(spark, data_dir, caplog):
    actors.actor_erasure(spark, data_dir)
    assert "may remain" not in caplog.text


def test_erased_ids_are_matched_exactly_and_recorded_once(
    spark, warehouse, as_if_large
):
    for _ in range(2):
        record_erased_actors(warehouse, create_df(spark, "actorid string", [("gone",)]))
    assert Table(warehouse, ERASED_ACTORS).version().number == 1
    df = create_df(
        spark,
        "number int, actorid string",
        enumerate([None, "Gone", "gone ", *["gone"] * 20]),
    )
    assert collect_sorted_tuples(exclude_erased_actors(warehouse, df)) == [
        (0, None),
        (1, "Gone"),
        (2, "gone "),
    ]
