"""Tests that backfills keep disk and memory usage low. All people and films are fictional."""

import re
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import datetime
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from dimhistory.folders import CONCURRENT_WRITERS_SETTING, Folder
from dimhistory.models import ACTORS, ACTORS_SCD, PLAYERS, PLAYERS_SCD
from dimhistory.operators.constraints import Constraints, ConstraintViolation
from dimhistory.operators.skew import TASK_ROWS_SETTING
from dimhistory.plans import actors, players
from dimhistory.plans.actors.erasure import erase_keys
from dimhistory.plans.actors.loads import build_snapshots_from_feed
from dimhistory.sources.inputs import ACTOR_FILMS
from dimhistory.sources.table import EntityClusteredLayout, Table
from dimhistory.specs import TableSpec
from tests.datasets import write_tables
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    create_df,
    collect_sorted_tuples,
)

STATE_SCHEMA = "name string, period int, value string"
STATES = TableSpec(
    "states",
    {"name": "string", "period": "int", "value": "string"},
    ("name", "period"),
    "period",
)
STORED_ROWS = [("a", period, "first") for period in range(1, 8)] + [("b", 6, "first")]


def make_credit(
    record_id: int, actorid: str, year: int, recorded_year: int = 2018
) -> dict:
    """Build a credit whose title is a SHA-256 digest, so it cannot compress below 32 bytes."""
    film = {
        "filmid": f"f{record_id}",
        "film": sha256(str(record_id).encode()).hexdigest(),
        "year": year,
        "rating": 7.5,
    }
    return {
        "record_id": record_id,
        "actorid": actorid,
        "recorded_at": datetime(recorded_year, 6, 1),
        **film,
    }


def write_player_seasons(folder: Path) -> str:
    """Write three seasons for each of 20 players, with the final record arriving late."""
    facts = [
        {
            "player_name": f"p{n % 20}",
            "season": 2016 + n // 20,
            "pts": n / 2,
            "record_id": n,
        }
        for n in range(60)
    ]
    dated_facts = [
        fact | {"recorded_at": datetime(2020 if fact is facts[-1] else 2018, 6, 1)}
        for fact in facts
    ]
    return write_tables(folder, player_seasons=dated_facts)


@pytest.fixture
def banded(spark, warehouse) -> Table:
    table = Table(warehouse, STATES)
    table.replace(
        create_df(spark, STATE_SCHEMA, STORED_ROWS), layout=EntityClusteredLayout(3, 7)
    )
    return table


@pytest.fixture
def writing_tasks(monkeypatch) -> dict[str, int]:
    """Record the partition count of the last shuffle before each table's first write, keyed by table name."""
    task_counts, original_write = {}, Folder._write

    def record_task_count(folder, df, *args, **kwargs):
        if shuffle_match := re.search(
            r"Exchange hashpartitioning\(.*?, (\d+)\)", get_executed_plan(df)
        ):
            task_counts.setdefault(
                Path(folder.path).parents[1].name, int(shuffle_match[1])
            )
        original_write(folder, df, *args, **kwargs)

    monkeypatch.setattr(Folder, "_write", record_task_count)
    return task_counts


def test_restatement_compresses_films_repeated_across_years(spark, warehouse, tmp_path):
    records = [
        *(
            make_credit(record_id, f"a{record_id % 50}", 1970)
            for record_id in range(5000)
        ),
        make_credit(5000, "a0", 1970, 2020),
    ]
    data_dir = write_tables(tmp_path / "inputs", actor_films=records)
    assert (
        actors.actors_late_credit_restatement(
            spark, data_dir, warehouse=warehouse.path
        ).count()
        == 49
    )
    title_bytes_in_both_writes = 2 * 49 * 5000 * 32
    assert (warehouse / ACTORS.name).size() < title_bytes_in_both_writes / 3


def test_restates_skewed_and_non_skewed_actors_together(spark, tmp_path, as_if_large):
    actor_ids = ["hot"] * 60 + [f"a{n % 20}" for n in range(40)]
    records = [
        make_credit(n, actor_id, 1965 + n * 7 % 57, 2018 + 2 * (n % 3 == 0))
        for n, actor_id in enumerate(actor_ids)
    ]
    data_dir = write_tables(tmp_path, actor_films=records * 2)
    job = actors.actors_late_credit_restatement
    assert_matches_sql(job(spark, data_dir), job, data_dir)


def test_partitions_sharing_files_are_read_and_replaced_independently(
    spark, warehouse, banded
):
    partition_files = [
        frozenset(banded.read([period]).inputFiles()) for period in banded.partitions()
    ]
    assert [partition_files.index(files) for files in partition_files] == [
        0,
        0,
        0,
        3,
        3,
        3,
        6,
    ]

    banded.replace_partitions(
        create_df(spark, STATE_SCHEMA, [("a", 2, "second"), ("a", 3, "second")]),
        [2, 3, 4],
    )
    banded.replace_partitions(create_df(spark, STATE_SCHEMA, [("a", 3, "third")]), [3])
    banded.remove_own_replaced_folders()
    table = Table.open(warehouse, STATES.name)
    assert collect_sorted_tuples(table.read()) == [
        STORED_ROWS[0],
        ("a", 2, "second"),
        ("a", 3, "third"),
        *STORED_ROWS[4:],
    ]
    assert collect_sorted_tuples(table.read([4, 5])) == [("a", 5, "first")]
    assert (table.partitions(), table.unused_folders()) == ([1, 2, 3, 5, 6, 7], [])
    assert (
        collect_sorted_tuples(table.read(version=table.past_version(1))) == STORED_ROWS
    )


@pytest.mark.parametrize(
    "row", [("a", 2, "again"), ("a", None, "undated"), (None, 2, "nameless")]
)
def test_clustered_write_rejects_invalid_keys_and_preserves_session_config(
    spark, banded, settings, row
):
    settings({CONCURRENT_WRITERS_SETTING: 3})
    with pytest.raises(ConstraintViolation):
        banded.replace(
            create_df(spark, STATE_SCHEMA, [*STORED_ROWS, row]),
            layout=EntityClusteredLayout(3, 7),
        )
    assert (
        collect_sorted_tuples(banded.read()),
        spark.conf.get(CONCURRENT_WRITERS_SETTING),
    ) == (STORED_ROWS, "3")


@pytest.mark.parametrize("replaced_earlier", [False, True])
def test_erasure_purges_key_from_clustered_files(
    spark, warehouse, banded, replaced_earlier
):
    unaffected_files = set(banded.read([1, 7]).inputFiles())
    if replaced_earlier:
        banded.replace_partitions(
            create_df(spark, STATE_SCHEMA, [("a", 6, "first")]), [6]
        )
    erase_keys(banded, create_df(spark, "name string", [("b",)]))
    on_disk_df = spark.read.parquet(*map(str, Path(warehouse.path).rglob("*.parquet")))
    assert collect_sorted_tuples(on_disk_df, "name") == [("a",)] * 7
    assert (
        collect_sorted_tuples(banded.read()),
        set(banded.read([1, 7]).inputFiles()),
    ) == (STORED_ROWS[:-1], unaffected_files)


def test_building_snapshots_for_non_skewed_actors_shuffles_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        actor_films=[
            make_credit(record_id, f"a{record_id % 5}", 2000) for record_id in range(20)
        ],
    )
    snapshots_df = build_snapshots_from_feed(
        ACTOR_FILMS.read(spark, data_dir), 1970, 2022
    )
    assert get_executed_plan(snapshots_df).count("- Exchange ") == 1


def test_valid_table_is_checked_with_one_group_per_entity(spark, monkeypatch):
    states_df = create_df(
        spark,
        STATE_SCHEMA,
        [(name, period, "x") for name in "ab" for period in range(60)],
    )
    group_counts = []
    original_group_by = type(states_df).groupBy

    def record_group_count(df, *columns):
        group_counts.append(df.select(*columns).distinct().count())
        return original_group_by(df, *columns)

    monkeypatch.setattr(type(states_df), "groupBy", record_group_count)
    Constraints(STATES).require_valid(states_df)
    assert group_counts == [2]


@pytest.mark.parametrize("repeated", [-(2**31), -1, 0, 63, 64])
def test_detects_duplicate_period_at_group_boundaries(spark, repeated):
    rows = [("a", period, "x") for period in (-(2**31), *range(-70, 70), 2**31 - 1)]
    Constraints(STATES).require_valid(create_df(spark, STATE_SCHEMA, rows))
    with pytest.raises(
        ConstraintViolation, match=f"'period': {repeated}, 'problem': 'repeated_key'"
    ):
        Constraints(STATES).require_valid(
            create_df(spark, STATE_SCHEMA, [*rows, ("a", repeated, "y")])
        )


def test_snapshot_and_history_write_tasks_scale_with_actor_count(
    spark, tmp_path, settings, writing_tasks
):
    settings({TASK_ROWS_SETTING: 10})
    data_dir = write_tables(
        tmp_path,
        actor_films=[
            make_credit(record_id, f"a{record_id % 20}", 2018)
            for record_id in range(60)
        ],
    )
    assert_matches_sql(
        actors.actors_end_to_end(spark, data_dir), actors.actors_end_to_end, data_dir
    )
    assert (writing_tasks[ACTORS.name], writing_tasks[ACTORS_SCD.name]) == (6, 10)


def test_snapshot_and_history_write_tasks_scale_with_player_count(
    spark, tmp_path, settings, writing_tasks
):
    settings({TASK_ROWS_SETTING: 10})
    data_dir = write_player_seasons(tmp_path)
    assert_matches_sql(
        players.players_end_to_end(spark, data_dir),
        players.players_end_to_end,
        data_dir,
    )
    assert (writing_tasks[PLAYERS.name], writing_tasks[PLAYERS_SCD.name]) == (6, 14)


@pytest.mark.parametrize(
    "job", [players.players_cumulative_backfill, players.players_late_fact_restatement]
)
def test_backfill_uses_concurrent_writer_per_season_to_avoid_sort(
    spark, warehouse, tmp_path, monkeypatch, job
):
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def record_writer_limit(writer, path, **options):
        if options["partitionBy"] == PLAYERS.partition_by:
            writer_limits.append(int(spark.conf.get(CONCURRENT_WRITERS_SETTING)))
        original_parquet(writer, path, **options)

    data_dir = write_player_seasons(tmp_path / "inputs")
    monkeypatch.setattr(DataFrameWriter, "parquet", record_writer_limit)
    assert_matches_sql(job(spark, data_dir, warehouse=warehouse.path), job, data_dir)
    assert writer_limits[0] > len(Table(warehouse, PLAYERS).partitions()) == 3


def test_unsorted_write_config_does_not_leak_to_concurrent_write(
    spark, warehouse, monkeypatch
):
    states_df = create_df(spark, STATE_SCHEMA, STORED_ROWS)
    writer_limits = []

    def fake_parquet(writer, path, **options):
        if path.endswith("unsorted"):
            wait(
                [pool.submit((warehouse / "plain").write_rows, states_df, "period")],
                timeout=1,
            )
        else:
            writer_limits.append(spark.conf.get(CONCURRENT_WRITERS_SETTING))

    monkeypatch.setattr(DataFrameWriter, "parquet", fake_parquet)
    with ThreadPoolExecutor() as pool:
        (warehouse / "unsorted").write_unsorted(states_df, "period")
    assert writer_limits == ["0"]
