"""Integration tests for jobs run sequentially against one warehouse as new source data arrives."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dimhistory.models import ACTOR_HISTORY, ACTORS, CREDIT_FEED, PLAYERS
from dimhistory.operators.constraints import ConstraintViolation
from dimhistory.operators.feeds import get_period_facts, is_complete
from dimhistory.operators.intervals import audit_intervals
from dimhistory.operators.skew import bloom_filter_by_keys
from dimhistory.plans import actors, audits, feeds, players
from dimhistory.plans.erased import DIGEST_COLUMN, ERASED_ACTORS
from dimhistory.plans.facts import (
    read_film_credits,
    get_quarantine_table,
    read_for_load,
)
from dimhistory.plans.feeds.films import BRIDGE
from dimhistory.plans.tables import (
    open_actor_history,
    open_players,
    get_player_history_table,
)
from dimhistory.sources.inputs import (
    ACTOR_FILMS,
    ACTOR_SNAPSHOTS,
    ERASURE_REQUESTS,
    PLAYER_SEASONS,
)
from dimhistory.sources.table import Table
from tests.datasets import write_tables
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    stop_before_publishing,
    collect_sorted_tuples,
)


def versions(warehouse, *table_names):
    return [Table.open(warehouse, name).version().number for name in table_names]


def build_season_records(*facts):
    columns = ("player_name", "season", "pts")
    return [
        dict(zip(columns, fact), record_id=record_id)
        for record_id, fact in enumerate(facts)
    ]


@pytest.mark.parametrize(
    ("build", "refresh", "source", "table", "through"),
    [
        (
            players.players_end_to_end,
            players.players_season_refresh,
            PLAYER_SEASONS,
            PLAYERS,
            "season",
        ),
        (
            actors.actors_end_to_end,
            actors.actors_yearly_refresh,
            ACTOR_FILMS,
            ACTORS,
            "last_year",
        ),
    ],
)
def test_period_loaded_in_two_batches_matches_rebuild(
    spark, warehouse, tmp_path, build, refresh, source, table, through
):
    def write_feed(name, facts):
        records = [
            {
                "record_id": record_id,
                "player_name": key,
                "actorid": key,
                "filmid": str(period),
                "rating": score,
            }
            | {"season": period, "year": period, "pts": 3 * score}
            for record_id, (key, period, score) in enumerate(facts)
        ]
        return write_tables(tmp_path / name, **{source.name: records})

    facts = [
        ("a", 2021, 9),
        ("b", 2021, 9),
        ("z", 2203, 9),
        ("a", 2022, 9),
        ("b", 2022, 1),
        ("c", 2022, 7),
    ]
    partial_dir = write_feed("half", facts[:4])
    full_dir = write_feed("whole", facts)
    build(spark, partial_dir, warehouse=warehouse.path, **{through: 2021})
    refresh(spark, partial_dir, warehouse=warehouse.path)
    history_df = refresh(spark, full_dir, warehouse=warehouse.path)

    expected_df = build(spark, full_dir, warehouse=(warehouse / "rebuilt").path)
    assert_same_rows(
        history_df.drop(table.partition_by), expected_df.drop(table.partition_by)
    )
    assert_same_rows(
        Table(warehouse, table).read(), Table(warehouse / "rebuilt", table).read()
    )

    versions_before = versions(warehouse, table.name, f"{table.name}_scd")
    refresh(spark, full_dir, warehouse=warehouse.path)
    assert versions(warehouse, table.name, f"{table.name}_scd") == versions_before
    refresh(spark, full_dir, warehouse=warehouse.path, through=2023)
    assert Table(warehouse, table).partitions() == [2021, 2022, 2023]


def test_refresh_adds_no_scd_version_for_stale_active_flag(spark, warehouse, tmp_path):
    columns = ("current_season", "years_since_last_season", "is_active")
    snapshots = [
        dict(zip(columns, row), player_name="a")
        for row in [(2021, 0, True), (2022, 1, True)]
    ]
    data_dir = write_tables(
        tmp_path,
        player_snapshots=snapshots,
        player_seasons=build_season_records(("b", 2023, 1)),
    )
    players.players_scd_backfill(spark, data_dir, warehouse=warehouse.path, as_of=2022)
    history_df = players.players_season_refresh(
        spark, data_dir, warehouse=warehouse.path
    )
    assert collect_sorted_tuples(
        history_df, "player_name", "start_season", "end_season", "is_active"
    ) == [
        ("a", 2021, 2021, True),
        ("a", 2022, 2023, False),
        ("b", 2023, 2023, True),
    ]


def test_repeated_restatement_publishes_no_new_version(spark, awkward_data, warehouse):
    players.players_late_fact_restatement(spark, awkward_data, warehouse=warehouse.path)
    players.players_season_refresh(
        spark, awkward_data, warehouse=warehouse.path, through=2019
    )
    versions_before = versions(warehouse, "players", "players_scd")
    assert players.players_late_fact_restatement(
        spark, awkward_data, warehouse=warehouse.path
    ).isEmpty()
    assert versions(warehouse, "players", "players_scd") == versions_before


def test_restatement_does_not_rewrite_unchanged_partitions(spark, warehouse, tmp_path):
    records = build_season_records(
        ("a", 2015, 5), ("b", 2017, 5), ("a", 2015, 5), ("b", 2017, 6)
    )
    records = [
        record | {"recorded_at": datetime(2017 + record["record_id"], 6, 1)}
        for record in records
    ]
    data_dir = write_tables(tmp_path, player_seasons=records)
    table = Table(warehouse, PLAYERS)
    assert players.players_late_fact_restatement(
        spark, data_dir, warehouse=warehouse.path
    ).isEmpty()
    unchanged_parts = (
        table.past_version(1).parts.items() & table.version().parts.items()
    )
    assert sorted(season for _, season in unchanged_parts) == [2015, 2016]
    assert collect_sorted_tuples(
        table.read([2018]), "player_name", "season_stats.pts"
    ) == [("a", [5]), ("b", [6])]


def test_restatement_rejects_imported_table(spark, awkward_data, warehouse):
    open_players(warehouse, awkward_data)
    with pytest.raises(ConstraintViolation, match="imported"):
        players.players_late_fact_restatement(
            spark, awkward_data, warehouse=warehouse.path
        )
    assert versions(warehouse, "players") == [1]


def test_period_facts_apply_year_corrections_without_shuffling_other_years(spark):
    records = [
        (1, "a", "moved", 2023),
        (2, "a", "moved", 1999),
        (4, "a", "came", 2023),
        (3, "a", "came", 1999),
    ]
    old_df = spark.range(10, 20_000).selectExpr("id", "string(id)", "'other'", "1980")
    feed_df = create_df(
        spark, "record_id bigint, actorid string, filmid string, year int", records
    ).union(old_df)
    facts_df = get_period_facts(feed_df, CREDIT_FEED, 2023)
    assert "LeftSemi, BuildRight" in get_executed_plan(facts_df)
    assert collect_sorted_tuples(facts_df) == [(4, "a", "came", 2023)]
    assert (
        bloom_filter_by_keys(
            feed_df, feed_df.filter("year = 2023"), CREDIT_FEED.keys
        ).count()
        == 4
    )


def test_quarantines_incomplete_rows_from_new_files_only(
    spark, awkward_data, warehouse, tmp_path
):
    feed_df = ACTOR_FILMS.read(spark, awkward_data)
    table = get_quarantine_table(warehouse, ACTOR_FILMS)
    parts = []
    for batch_filter in ("record_id % 3 = 0", None, "record_id % 3 <> 0"):
        if batch_filter:
            feed_df.filter(batch_filter).write.mode("append").parquet(
                ACTOR_FILMS.path(tmp_path)
            )
        read_for_load(warehouse, str(tmp_path), ACTOR_FILMS, CREDIT_FEED)
        parts.append(set(table.version().parts))
    assert parts[0] == parts[1] < parts[2]
    assert_same_rows(table.read(), feed_df.filter(~is_complete(CREDIT_FEED)))


def test_reports_read_loaded_table_and_constraints_persist(
    spark, warehouse, tmp_path, empty_data
):
    data_dir = write_tables(
        tmp_path, player_seasons=build_season_records(("a", 2020, 5), ("a", 2021, 15))
    )
    report_df = players.players_load_and_report(
        spark, data_dir, warehouse=warehouse.path, ranked_season=2021
    )
    assert collect_sorted_tuples(report_df) == [("a", "average", False, 5, 2, 3.0, 1)]
    rerun_df = players.players_load_and_report(
        spark, empty_data, warehouse=warehouse.path, ranked_season=2021, load=False
    )
    assert_same_rows(rerun_df, report_df)
    top_improvers_df = players.players_top_improvers(
        spark, empty_data, warehouse=warehouse.path, season=2021
    )
    assert collect_sorted_tuples(top_improvers_df) == [("a", 5, 15, 3)]

    table = open_players(warehouse, empty_data)
    with pytest.raises(ConstraintViolation, match="unknown_label"):
        table.replace_partitions(
            table.read([2022]).withColumn("scoring_class", F.lit("legend")), [2022]
        )


def test_export_reflects_catch_up_load(spark, small_data, warehouse):
    history_df = actors.actors_scd_catch_up(spark, small_data, warehouse=warehouse.path)
    export_df = actors.actors_scd_sorted_export(
        spark, small_data, warehouse=warehouse.path
    )
    assert_same_rows(export_df.drop("row_no"), history_df)


def test_refresh_extends_repaired_history(spark, medium_data, warehouse):
    actors.scd_merge_adjacent_versions(spark, medium_data, warehouse=warehouse.path)
    history_df = actors.actors_yearly_refresh(
        spark, medium_data, warehouse=warehouse.path
    )
    assert set(
        collect_sorted_tuples(audit_intervals(history_df, ACTOR_HISTORY), "problem")
    ) == {("gap",)}


def test_catch_up_enforces_constraints_from_initial_load(spark, warehouse, tmp_path):
    version = {
        "actorid": "a",
        "quality_class": "good",
        "start_year": 2018,
        "end_year": 2018,
        "current_year": 2018,
    }
    snapshot = {"actorid": "a", "quality_class": "legend", "current_year": 2019}
    data_dir = write_tables(
        tmp_path, actor_versions=[version], actor_snapshots=[snapshot]
    )
    audits.table_rules_across_loads(spark, data_dir, warehouse=warehouse.path)
    with pytest.raises(ConstraintViolation, match="unknown_label"):
        open_actor_history(warehouse, data_dir).load(
            ACTOR_SNAPSHOTS.read(spark, data_dir), 2019, 2019
        )


def test_retention_preserves_history_and_facts_and_blocks_backfill(
    spark, small_data, warehouse
):
    with stop_before_publishing(3):
        players.players_snapshot_retention(spark, small_data, warehouse=warehouse.path)
    outcomes_df = players.players_snapshot_retention(
        spark, small_data, warehouse=warehouse.path
    )
    table = Table(warehouse, PLAYERS)
    before_df = table.read(version=table.past_version(1))
    retained_df = outcomes_df.filter("outcome <> 'expired'")
    assert_same_rows(
        table.read(),
        before_df.join(retained_df, list(PLAYERS.key), "left_semi").select(
            *PLAYERS.columns
        ),
    )
    fact_exprs = ("player_name", "explode(array_compact(season_stats))")
    assert set(collect_sorted_tuples(table.read(), *fact_exprs)) == set(
        collect_sorted_tuples(before_df, *fact_exprs)
    )
    assert_same_rows(
        get_player_history_table(warehouse).read(),
        players.players_scd_backfill(spark, small_data, as_of=2022),
    )

    versions_before = versions(warehouse, "players", "players_scd")
    assert_same_rows(
        players.players_snapshot_retention(spark, small_data, warehouse=warehouse.path),
        retained_df,
    )
    with pytest.raises(ConstraintViolation, match="expired"):
        players.players_scd_backfill(spark, small_data, warehouse=warehouse.path)
    assert versions(warehouse, "players", "players_scd") == versions_before


def test_bridge_table_contains_all_credits_and_load_is_idempotent(
    spark, awkward_data, warehouse
):
    films_df = feeds.film_dimension_load(spark, awkward_data, warehouse=warehouse.path)
    joined_df = Table(warehouse, BRIDGE).read().join(films_df, "film_key", "left")
    assert collect_sorted_tuples(
        joined_df, "actorid", "filmid"
    ) == collect_sorted_tuples(
        read_film_credits(spark, awkward_data), "actorid", "filmid"
    )
    feeds.film_dimension_load(spark, awkward_data, warehouse=warehouse.path)
    assert versions(warehouse, "films", BRIDGE.name) == [2, 2]


def test_erasure_purges_actors_from_all_files_and_skips_unaffected_partitions(
    spark, awkward_data, warehouse
):
    report = actors.actor_erasure(
        spark, awkward_data, warehouse=warehouse.path
    ).collect()
    requested_ids = {
        actorid
        for (actorid,) in collect_sorted_tuples(
            ERASURE_REQUESTS.read(spark, awkward_data).dropna(), "actorid"
        )
    }
    for path in Path(warehouse.path).rglob("*.parquet"):
        column = DIGEST_COLUMN if ERASED_ACTORS.name in path.parts else "actorid"
        assert not requested_ids & set(pq.ParquetFile(path).read()[column].to_pylist())

    table_names = {row.table_name for row in report}
    for table in (Table.open(warehouse, name) for name in table_names):
        unchanged_periods = {
            period
            for _, period in table.past_version(1).parts.items()
            & table.version().parts.items()
        }
        assert unchanged_periods == {
            row.period
            for row in report
            if row.table_name == table.spec.name and not row.rewritten
        }
    versions_before = versions(warehouse, *table_names)
    assert (
        actors.actor_erasure(spark, awkward_data, warehouse=warehouse.path)
        .filter("rewritten")
        .isEmpty()
    )
    assert versions(warehouse, *table_names) == versions_before


def test_restarted_erasure_completes_and_logs_orphaned_folders(
    spark, warehouse, tmp_path, caplog
):
    records = [
        {"actorid": actorid, "year": None} for actorid in ("gone", "stays", None)
    ]
    data_dir = write_tables(
        tmp_path, actor_films=records, erasure_requests=[{"actorid": "gone"}]
    )
    actors.actor_erasure(
        spark,
        write_tables(tmp_path / "earlier", actor_films=records),
        warehouse=warehouse.path,
    )
    with stop_before_publishing(2):
        actors.actor_erasure(spark, data_dir, warehouse=warehouse.path)
    table = Table.open(warehouse, "actor_films")
    assert table.read().count() == 3

    report_df = actors.actor_erasure(spark, data_dir, warehouse=warehouse.path)
    assert collect_sorted_tuples(report_df) == [("actor_films", None, 1, 2, 1, True)]
    assert table.unused_folders() and all(
        folder in caplog.text for folder in table.unused_folders()
    )
