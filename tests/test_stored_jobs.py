"""Tests for the tables that jobs write to the warehouse, failure recovery and idempotency."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dimhistory.catalog import discover_jobs
from dimhistory.models import (
    ACTOR_HISTORY,
    ACTOR_MODEL,
    ACTORS,
    CREDIT_FEED,
    CREDITS,
    PLAYER_HISTORY,
    PLAYER_MODEL,
    PLAYERS,
    PLAYERS_SCD,
    SEASON_FACTS,
    SEASON_FEED,
)
from dimhistory.operators.cumulative import cumulative_backfill
from dimhistory.operators.feeds import is_complete
from dimhistory.operators.history import audit_continuity, clean_history, unnest_history
from dimhistory.operators.intervals import state_as_of
from dimhistory.plans import actors, audits, feeds, players
from dimhistory.plans.actors.exports import LISTING
from dimhistory.plans.actors.repairs import CLASS_HISTORY
from dimhistory.plans.actors.versions import build_versions_from_credits
from dimhistory.plans.facts import read_film_credits, get_quarantine_table, season_facts
from dimhistory.sources.history_table import HistoryTable
from dimhistory.sources.inputs import (
    ACTOR_FILMS,
    ACTOR_SNAPSHOTS,
    PLAYER_SEASONS,
    PLAYER_SNAPSHOTS,
)
from dimhistory.sources.table import PeriodGapError, Table
from dimhistory.specs import TableSpec
from tests.datasets import write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    stop_before_publishing,
    collect_sorted_tuples,
)


def backfill_players(spark, data_dir, **options):
    return cumulative_backfill(
        season_facts(spark, data_dir, *PLAYER_MODEL.fact_columns),
        PLAYER_MODEL,
        **options,
    )


@pytest.mark.parametrize(
    ("name", "stops"),
    [
        ("players_end_to_end", (2, 2)),
        ("actors_end_to_end", (2, 3)),
        ("actors_history_takeover", (4, 3)),
        ("film_dimension_load", (3, 2)),
        ("players_season_by_season_load", (6, 5)),
        ("actors_scd_catch_up", (1, 2)),
        ("actors_scd_upsert_year", (2,)),
        ("credits_upsert", (2,)),
        ("scd_rollback", (2,)),
        ("season_partition_reload", (2,)),
        ("snapshot_add_column", (2, 2)),
    ],
)
def test_interrupted_job_recovers_on_rerun(spark, awkward_data, warehouse, name, stops):
    job = discover_jobs()[name]
    for commit_number in stops:
        with stop_before_publishing(commit_number):
            job(spark, awkward_data, warehouse=warehouse.path)
    assert_matches_sql(
        job(spark, awkward_data, warehouse=warehouse.path), job, awkward_data
    )


@pytest.mark.parametrize(
    "name",
    [
        "players_end_to_end",
        "actors_end_to_end",
        "actors_history_takeover",
        "actors_scd_catch_up",
        "actors_scd_upsert_year",
        "scd_rollback",
        "season_partition_reload",
        "snapshot_add_column",
    ],
)
def test_job_is_idempotent(spark, awkward_data, warehouse, name):
    job = discover_jobs()[name]
    assert_same_rows(
        *(job(spark, awkward_data, warehouse=warehouse.path) for _ in range(2))
    )


@pytest.mark.parametrize(
    ("build", "refresh", "table", "through", "last"),
    [
        (
            players.players_end_to_end,
            players.players_season_refresh,
            PLAYERS,
            "season",
            2023,
        ),
        (
            actors.actors_end_to_end,
            actors.actors_yearly_refresh,
            ACTORS,
            "last_year",
            2024,
        ),
    ],
)
def test_incremental_refresh_matches_full_rebuild(
    spark, awkward_data, warehouse, build, refresh, table, through, last
):
    incremental_dir = warehouse / "stepped"
    rebuild_dir = warehouse / "rebuilt"
    expected_df = build(
        spark, awkward_data, warehouse=rebuild_dir.path, **{through: last}
    )

    build(spark, awkward_data, warehouse=incremental_dir.path, **{through: last - 2})
    with stop_before_publishing(3):
        refresh(spark, awkward_data, warehouse=incremental_dir.path)
    for _ in range(2):
        history_df = refresh(spark, awkward_data, warehouse=incremental_dir.path)
        assert_same_rows(
            history_df.drop(table.partition_by), expected_df.drop(table.partition_by)
        )
    assert_same_rows(
        Table(incremental_dir, table).read(), Table(rebuild_dir, table).read()
    )


def test_first_refresh_bootstraps_from_existing_tables(spark, small_data):
    for refresh, load, spec in (
        (
            players.players_season_refresh,
            players.players_next_season_load,
            PLAYER_HISTORY,
        ),
        (actors.actors_yearly_refresh, actors.actors_next_year_load, ACTOR_HISTORY),
    ):
        latest_df = state_as_of(refresh(spark, small_data), spec, 2023)
        assert_same_rows(
            *(
                df.select(*spec.keys, *spec.tracked)
                for df in (latest_df, load(spark, small_data))
            )
        )


@pytest.mark.parametrize(
    "refresh", [players.players_season_refresh, actors.actors_yearly_refresh]
)
def test_refresh_with_empty_input_returns_empty_history(spark, empty_data, refresh):
    assert refresh(spark, empty_data).isEmpty()


def test_landing_loads_or_quarantines_every_row(spark, awkward_data, warehouse):
    feeds.fact_feeds_landing(spark, awkward_data, warehouse=warehouse.path)
    for source, spec in ((PLAYER_SEASONS, SEASON_FACTS), (ACTOR_FILMS, CREDITS)):
        rejected_df = Table(warehouse, TableSpec(f"{source.name}_rejected", {})).read()
        exploded_df = rejected_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "row_count"))
        ).select(*source.columns)
        assert_same_rows(
            Table(warehouse, spec).read().unionByName(exploded_df),
            source.read(spark, awkward_data),
        )


def test_credits_upsert_is_idempotent(spark, awkward_data, warehouse):
    first_df, second_df = (
        feeds.credits_upsert(spark, awkward_data, warehouse=warehouse.path)
        for _ in range(2)
    )
    assert_same_rows(first_df.drop("outcome"), second_df.drop("outcome"))


def test_season_by_season_load_resumes_and_matches_backfill(
    spark, awkward_data, warehouse
):
    table = Table(warehouse, PLAYERS)
    with stop_before_publishing(7):
        players.players_season_by_season_load(
            spark, awkward_data, warehouse=warehouse.path
        )
    assert table.partitions() == [2014, 2015, 2016]
    files = set(table.read().inputFiles())

    players.players_season_by_season_load(spark, awkward_data, warehouse=warehouse.path)
    assert files < set(table.read().inputFiles())
    assert_same_rows(table.read(), backfill_players(spark, awkward_data, lagged=True))


@pytest.mark.parametrize(
    ("load", "period", "spec", "snapshots", "source", "feed"),
    [
        (
            players.players_next_season_load,
            "season",
            PLAYERS,
            PLAYER_SNAPSHOTS,
            PLAYER_SEASONS,
            SEASON_FEED,
        ),
        (
            actors.actors_next_year_load,
            "year",
            ACTORS,
            ACTOR_SNAPSHOTS,
            ACTOR_FILMS,
            CREDIT_FEED,
        ),
    ],
)
def test_load_writes_only_target_partition(
    spark, small_data, warehouse, load, period, spec, snapshots, source, feed
):
    table = Table(warehouse, spec)
    first_load_df = load(spark, small_data, warehouse=warehouse.path)
    assert_same_rows(
        load(spark, small_data, warehouse=warehouse.path, **{period: 2023}),
        first_load_df,
    )
    assert table.partitions()[-1] == 2023
    assert set(table.past_version(1).parts) < set(table.version().parts)
    assert_same_rows(
        table.read(table.partitions()[:-1]), snapshots.read(spark, small_data)
    )

    incomplete_df = source.read(spark, small_data).filter(~is_complete(feed))
    assert_same_rows(get_quarantine_table(warehouse, source).read(), incomplete_df)

    inactive_df = load(spark, small_data, warehouse=warehouse.path)
    assert set(collect_sorted_tuples(inactive_df, spec.partition_by, "is_active")) == {
        (2024, False)
    }
    assert inactive_df.count() == first_load_df.count()


def test_stored_film_arrays_contain_all_credits_in_order(
    spark, awkward_data, warehouse
):
    actors.actors_cumulative_backfill(spark, awkward_data, warehouse=warehouse.path)
    elements_df = unnest_history(
        Table(warehouse, ACTORS).read([2022]), ["actorid"], ACTOR_MODEL.history
    )
    assert_same_rows(elements_df, actors.actor_history_elements(spark, awkward_data))


def test_activity_repair_updates_only_flag_and_is_idempotent(
    spark, awkward_data, warehouse
):
    table = Table(warehouse, PLAYERS)
    players.players_activity_repair(spark, awkward_data, warehouse=warehouse.path)
    assert_same_rows(
        table.read().drop("is_active"),
        PLAYER_SNAPSHOTS.read(spark, awkward_data).drop("is_active"),
    )

    version = table.version()
    assert (
        players.players_activity_repair(spark, awkward_data, warehouse=warehouse.path)
        .filter("was_changed")
        .isEmpty()
    )
    assert table.version() == version


def test_activity_repair_adds_missing_flag_column(spark, awkward_data, warehouse):
    table_without_flag = Table(
        warehouse, PLAYERS.with_any_labels().without_column("is_active")
    )
    table_without_flag.import_once(PLAYER_SNAPSHOTS.read(spark, awkward_data))
    repaired_df = players.players_activity_repair(
        spark, awkward_data, warehouse=warehouse.path
    )
    assert set(
        collect_sorted_tuples(
            repaired_df, "is_active <=> (years_since_last_season = 0)"
        )
    ) == {(True,)}


def test_gap_fill_adds_missing_snapshots_and_is_idempotent(
    spark, awkward_data, warehouse
):
    players.players_snapshot_gap_fill(spark, awkward_data, warehouse=warehouse.path)
    assert (
        audit_continuity(Table(warehouse, PLAYERS).read(), PLAYER_MODEL)
        .filter("problem = 'missing_next'")
        .isEmpty()
    )
    assert players.players_snapshot_gap_fill(
        spark, awkward_data, warehouse=warehouse.path
    ).isEmpty()


def test_restated_players_match_full_rebuild(spark, awkward_data, warehouse):
    assert not players.players_late_fact_restatement(
        spark, awkward_data, warehouse=warehouse.path
    ).isEmpty()
    rebuilt_df = backfill_players(spark, awkward_data, end=2018)
    assert_same_rows(Table(warehouse, PLAYERS).read(), rebuilt_df)
    assert players.players_late_fact_restatement(
        spark, awkward_data, warehouse=warehouse.path
    ).isEmpty()
    assert_same_rows(Table(warehouse, PLAYERS).read(), rebuilt_df)


def test_refresh_propagates_restatement_to_history(
    spark, awkward_data, warehouse, tmp_path
):
    first_load_df = PLAYER_SEASONS.read(spark, awkward_data).filter(
        "recorded_at < '2019-01-01' AND season <= 2022"
    )
    first_load_df.write.parquet(f"{tmp_path}/player_seasons.parquet")
    players.players_end_to_end(spark, str(tmp_path), warehouse=warehouse.path)

    players.players_late_fact_restatement(spark, awkward_data, warehouse=warehouse.path)
    history_df = players.players_season_refresh(
        spark, awkward_data, warehouse=warehouse.path
    )
    rebuilt_df = players.players_end_to_end(spark, awkward_data, season=2023)
    assert_same_rows(
        history_df.drop("current_season"), rebuilt_df.drop("current_season")
    )


def test_refresh_raises_on_missing_snapshot_years(spark, small_data, warehouse):
    actors.scd_rollback(spark, small_data, warehouse=warehouse.path)
    with pytest.raises(PeriodGapError, match="needs period 2011 before 2019"):
        actors.actors_yearly_refresh(spark, small_data, warehouse=warehouse.path)


def test_restated_history_matches_full_rebuild(spark, awkward_data, warehouse):
    with stop_before_publishing(2):
        actors.actors_scd_restatement(spark, awkward_data, warehouse=warehouse.path)
    changes_df = actors.actors_scd_restatement(
        spark, awkward_data, warehouse=warehouse.path
    )
    assert_matches_sql(changes_df, actors.actors_scd_restatement, awkward_data)

    rebuilt_df = build_versions_from_credits(
        read_film_credits(spark, awkward_data, "rating"), 1970, 2018
    )
    assert_same_rows(Table(warehouse, CLASS_HISTORY).read(), rebuilt_df)
    assert actors.actors_scd_restatement(
        spark, awkward_data, warehouse=warehouse.path
    ).isEmpty()


def test_replayed_requests_are_all_skipped(spark, awkward_data, warehouse):
    history_df = actors.actors_scd_catch_up(
        spark, awkward_data, warehouse=warehouse.path
    )
    report_df = actors.actors_scd_restart_and_replay(
        spark, awkward_data, warehouse=warehouse.path
    )
    assert set(
        collect_sorted_tuples(report_df, "outcome", "extended", "inserted", "versions")
    ) == {("skipped", 0, 0, history_df.count())}


def test_film_history_cleanup_preserves_other_columns_and_is_idempotent(
    spark, awkward_data, warehouse
):
    actors.film_history_cleanup(spark, awkward_data, warehouse=warehouse.path)
    cleaned_df = Table(warehouse, ACTORS).read()
    assert_same_rows(
        cleaned_df.drop("films"),
        ACTOR_SNAPSHOTS.read(spark, awkward_data).drop("films"),
    )
    assert_same_rows(
        clean_history(cleaned_df, "films", ["year", "filmid"]).select(*ACTORS.columns),
        cleaned_df,
    )


def test_export_is_sorted_across_files(spark, awkward_data, warehouse, as_if_large):
    listing_df = actors.actors_scd_sorted_export(
        spark, awkward_data, warehouse=warehouse.path
    )
    files = sorted(Table(warehouse, LISTING).read().inputFiles())
    row_numbers = [
        number
        for path in files
        for number in pq.ParquetFile(path.removeprefix("file://")).read()["row_no"]
    ]
    assert len(files) > 1
    assert [number.as_py() for number in row_numbers] == [
        row.row_no for row in listing_df.collect()
    ]


def test_audits_publish_only_valid_tables(spark, awkward_data, warehouse, tmp_path):
    checked_tables = [
        Table(warehouse, TableSpec(f"checked_{name}", {}))
        for name in ("player_seasons", "actor_versions")
    ]
    valid_data = write_tables(
        tmp_path / "clean",
        player_seasons=[{"record_id": 1, "player_name": "", "season": 2000}],
        actor_versions=[{"actorid": "a", "start_year": 2000, "quality_class": None}],
    )
    for data_dir, is_valid in ((awkward_data, False), (valid_data, True)):
        for audit in (audits.primary_key_violations, audits.class_label_violations):
            assert (
                audit(spark, data_dir, warehouse=warehouse.path).isEmpty() is is_valid
            )
        assert [table.exists() for table in checked_tables] == [is_valid, is_valid]

    later_data = write_tables(
        tmp_path / "later",
        player_seasons=[{"record_id": 2, "player_name": "", "season": 2001}],
    )
    for data_dir, record_id in ((awkward_data, 1), (later_data, 2)):
        audits.primary_key_violations(spark, data_dir, warehouse=warehouse.path)
        assert collect_sorted_tuples(checked_tables[0].read(), "record_id") == [
            (record_id,)
        ]


def test_scd_increment_does_not_modify_stored_history(spark, awkward_data, warehouse):
    players.players_scd_increment(
        spark, awkward_data, warehouse=warehouse.path
    ).collect()
    stored_df = HistoryTable(warehouse, PLAYERS_SCD, PLAYER_HISTORY).read()
    assert_matches_sql(stored_df, players.players_scd_backfill, awkward_data)
