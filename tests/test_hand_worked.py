"""End-to-end job tests on small synthetic inputs, with hand-computed expected rows and schemas."""

from datetime import date, datetime

import pytest

from dimhistory.plans import activity, actors, audits, feeds, players
from tests.datasets import write_tables
from tests.support import assert_same_rows

VERSION_COLUMNS = "actorid quality_class is_active start_year end_year"
RECORD_COLUMNS = "record_id actorid filmid year rating recorded_at"


def rows(columns: str, *values: tuple, **common_fields) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True), **common_fields) for row in values
    ]


def films(*values: tuple) -> list[dict]:
    return rows("year filmid rating", *values)


def mid_year_timestamp(year: int) -> datetime:
    return datetime(year, 7, 1)


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(
        job, tables: dict, schema: str, expected: list[tuple], **job_kwargs
    ) -> None:
        result_df = job(spark, write_tables(tmp_path, **tables), **job_kwargs)
        assert result_df.dtypes == [
            tuple(column.split()) for column in schema.split(",")
        ]
        assert_same_rows(result_df, expected)

    return assert_job_output


def test_actor_class_revisions(check):
    records = rows(
        RECORD_COLUMNS,
        (1, "a", "f", 2018, 9, mid_year_timestamp(2018)),
        (2, "a", "f", 2018, 5, mid_year_timestamp(2020)),
    )
    records += rows(
        RECORD_COLUMNS,
        (3, "b", "f", 2021, 7.5, mid_year_timestamp(2022)),
        (4, "c", "f", 2000, 9, mid_year_timestamp(2000)),
    )
    expected = [
        ("a", 2018, "star", "bad"),
        ("a", 2019, "star", "bad"),
        ("b", 2021, None, "good"),
    ]
    schema = "actorid string, year int, class_then string, class_now string"
    check(feeds.actor_class_revisions, {"actor_films": records}, schema, expected)


def test_late_fact_impact(check):
    late_records = rows(
        RECORD_COLUMNS,
        (2, "a", "f", 2000, 5, mid_year_timestamp(2003)),
        (3, "a", "g", 1965, 5, mid_year_timestamp(1972)),
    )
    on_time_records = rows(
        RECORD_COLUMNS,
        (1, "a", "f", 2000, 5, mid_year_timestamp(2000)),
        (4, "b", "g", 1965, 5, mid_year_timestamp(1970)),
    )
    schema = "actorid string, late_additions bigint, late_corrections bigint, rebuild_from int, max_delay int"
    check(
        feeds.late_fact_impact,
        {"actor_films": late_records * 2 + on_time_records},
        schema,
        [("a", 1, 1, 1970, 3)],
    )


def test_history_growth_by_year(check):
    records = rows(
        "record_id actorid filmid year",
        (1, "a", "f", 1965),
        (2, "b", "f", 1971),
        (3, "b", "g", 1973),
    )
    schema = "year int, snapshot_rows bigint, history_elements bigint, longest_history bigint, stored_elements bigint"
    expected = [
        (1970, 1, 0, 0, 0),
        (1971, 2, 1, 1, 1),
        (1972, 2, 1, 1, 2),
        (1973, 2, 2, 2, 4),
    ]
    check(
        actors.history_growth_by_year,
        {"actor_films": records},
        schema,
        expected,
        last_year=1973,
    )


def test_actor_class_dimension(check):
    versions = [
        ("a", "good", True, 2010, 2011),
        ("a", "good", True, 2012, 2016),
        ("a", "bad", True, 2015, 2018),
    ]
    schema = """version_key string, actorid string, version_no int, actor string, quality_class string,
        is_active boolean, start_year int, end_year int, previous_class string, latest_class string,
        is_current boolean"""
    expected = [
        (
            "f97325cb490498e418ac965cf273355a",
            "a",
            1,
            None,
            "good",
            True,
            2010,
            2014,
            None,
            "bad",
            False,
        ),
        (
            "8a07b42f946757c48ed55739698266e7",
            "a",
            2,
            None,
            "bad",
            True,
            2015,
            2018,
            "good",
            "bad",
            True,
        ),
    ]
    check(
        actors.actor_class_dimension,
        {"actor_versions": rows(VERSION_COLUMNS, *versions, current_year=2018)},
        schema,
        expected,
    )


def test_actor_snapshot_drift(check):
    snapshot_values = [
        ("a", 8, "good", True),
        ("b", 8.2, "good", True),
        ("c", 8, "star", None),
    ]
    history = [*films((2019, "f", 8.1), (2020, "g", 7.9)), None]
    snapshots = rows(
        "actorid avg_rating quality_class is_active",
        *snapshot_values,
        current_year=2020,
        films=history
    )
    expected = [
        ("b", 2020, "wrong_mean"),
        ("c", 2020, "wrong_activity"),
        ("c", 2020, "wrong_class"),
    ]
    schema = "actorid string, current_year int, problem string"
    check(audits.actor_snapshot_drift, {"actor_snapshots": snapshots}, schema, expected)


def test_actors_scd_from_snapshot(check):
    single_film = films((2021, "f", 9))
    snapshots = [
        ("whole", 2022, [*single_film, *single_film, *films((2022, "g", 4))]),
        ("missing", 2021, single_film),
    ]
    snapshots += [
        ("null", 2021, single_film),
        ("null", 2022, None),
        ("empty", 2021, single_film),
        ("empty", 2022, []),
    ]
    snapshots += [("filmless", 2020, []), ("filmless", 2022, [None])]
    schema = """actor string, actorid string, quality_class string, is_active boolean,
        start_year int, end_year int, current_year int"""
    expected = [
        (None, "whole", "star", True, 2021, 2021, 2022),
        (None, "whole", "average", True, 2022, 2022, 2022),
        (None, "missing", "star", True, 2021, 2021, 2021),
        (None, "null", "star", True, 2021, 2021, 2021),
        (None, "empty", "star", True, 2021, 2021, 2021),
        (None, "filmless", "bad", False, 2020, 2022, 2022),
    ]
    tables = {"actor_snapshots": rows("actorid current_year films", *snapshots)}
    check(actors.actors_scd_from_snapshot, tables, schema, expected)


def test_actors_scd_reconciliation(check):
    tables = {
        "actor_snapshots": rows(
            "actorid current_year films",
            ("a", 2021, films((2015, "f", 9))),
            ("a", 2022, []),
        ),
        "actor_versions": rows(
            VERSION_COLUMNS,
            ("a", "star", True, 2015, 2017),
            ("a", "star", False, 2016, 2016),
        ),
    }
    schema = """actorid string, year int, problem string, expected_class string, expected_active boolean,
        stored_class string, stored_active boolean"""
    expected = [
        ("a", 2017, "differs", "star", False, "star", True),
        ("a", 2018, "missing", "star", False, None, None),
    ]
    check(actors.actors_scd_reconciliation, tables, schema, expected)


def test_actor_history_temporal_join(check):
    agency_versions = [
        ("a", "x", 1999, 2001),
        ("a", "x", 2002, 2008),
        ("b", "x", 2000, 2009),
    ]
    tables = {
        "actor_versions": rows(
            VERSION_COLUMNS,
            ("a", "good", True, 2000, 2009),
            ("a", "bad", True, 2004, 2005),
        ),
        "actor_agency_versions": rows(
            "actorid agency start_year end_year", *agency_versions
        ),
    }
    schema = """actorid string, start_year int, end_year int, quality_class string, is_active boolean,
        agency string, is_exclusive boolean"""
    intervals = [(2000, 2003, "good"), (2004, 2005, "bad"), (2006, 2008, "good")]
    check(
        actors.actor_history_temporal_join,
        tables,
        schema,
        [("a", *interval, True, "x", None) for interval in intervals],
    )


def test_class_tenure_survival(check):
    versions = [
        ("a", "good", True, 2000, 2000),
        ("a", "bad", True, 2001, 2001),
        ("b", "good", True, 2000, 2000),
    ]
    versions += [
        ("c", "good", True, 2000, 2000),
        ("c", "good", False, 2001, 2002),
        ("c", "legend", True, 2003, 2003),
    ]
    schema = "quality_class string, years int, ended bigint, censored bigint, at_risk bigint, survival double"
    expected = [
        ("bad", 1, 0, 1, 1, 1.0),
        ("good", 1, 1, 1, 3, 2 / 3),
        ("good", 3, 1, 0, 1, 0.0),
    ]
    check(
        actors.class_tenure_survival,
        {"actor_versions": rows(VERSION_COLUMNS, *versions)},
        schema,
        expected,
    )


def test_scd_change_causes(check):
    next_states = [
        ("a", "bad", True),
        ("b", "good", None),
        ("c", None, False),
        ("d", "good", True),
    ]
    versions = [(key, "good", True, 2000, 2000) for key in "abcd"] + [
        (*row, 2001, 2001) for row in next_states
    ]
    schema = """start_year int, new_actor bigint, class_only bigint, activity_only bigint,
        class_and_activity bigint, nothing_tracked bigint"""
    expected = [(2000, 4, 0, 0, 0, 0), (2001, 0, 1, 1, 1, 1)]
    check(
        audits.scd_change_causes,
        {"actor_versions": rows(VERSION_COLUMNS, *versions)},
        schema,
        expected,
    )


def test_season_facts_from_snapshots(check):
    older_stats = rows("season pts", (2000, 1), (2001, 2))
    newer_stats = [*rows("season pts", (2001, 3), (None, 4)), None]
    snapshots = rows(
        "current_season season_stats",
        (2001, older_stats),
        (2002, newer_stats),
        (2003, None),
        player_name="a",
    )
    schema = "player_name string, season int, gp int, pts float, reb float, ast float"
    expected = [("a", 2000, None, 1, None, None), ("a", 2001, None, 3, None, None)]
    check(
        players.season_facts_from_snapshots,
        {"player_snapshots": snapshots},
        schema,
        expected,
    )


def test_players_snapshot_retention(check):
    stats_2000, stats_2001, superseded_stats = rows(
        "season pts", (2000, None), (2001, 2), (2001, None)
    )
    snapshots = [
        (2000, None, [stats_2000, None, stats_2000]),
        (2001, None, [superseded_stats]),
        (2002, "", None),
        (2003, None, None),
    ]
    snapshots += [
        (2004, None, [stats_2001, stats_2000]),
        (2005, None, []),
        (2008, None, [stats_2001]),
    ]
    schema = "player_name string, current_season int, outcome string, covered_by int"
    outcomes = [
        (2000, "expired", 2004),
        (2001, "retained", None),
        (2002, "retained", None),
        (2003, "expired", 2008),
    ]
    outcomes += [
        (2004, "retained", None),
        (2005, "recent", None),
        (2008, "recent", None),
    ]
    tables = {
        "player_snapshots": rows(
            "current_season college season_stats", *snapshots, player_name="a"
        )
    }
    check(
        players.players_snapshot_retention,
        tables,
        schema,
        [("a", *outcome) for outcome in outcomes],
    )


def test_player_status_counts(check):
    records = rows(
        "record_id player_name season",
        (1, "a", 2000),
        (2, "a", 2001),
        (3, "b", 2000),
        (4, "b", 2003),
    )
    schema = "season int, new_players bigint, continuing bigint, returned bigint, just_left bigint, still_idle bigint"
    expected = [
        (2000, 2, 0, 0, 0, 0),
        (2001, 0, 1, 0, 1, 0),
        (2002, 0, 0, 0, 1, 1),
        (2003, 0, 0, 1, 0, 1),
    ]
    check(players.player_status_counts, {"player_seasons": records}, schema, expected)


def test_user_activity_windows(check):
    events = [
        (user_id, datetime(2024, 1, day))
        for user_id, day in [(1, 1), (1, 1), (2, 1), (2, 2), (3, 4)]
    ]
    schema = "snapshot_day date, daily_users bigint, weekly_users bigint, monthly_users bigint, known_users bigint"
    daily_counts = [(2, 2, 2, 2), (1, 2, 2, 2), (0, 1, 2, 2), (1, 1, 2, 3)]
    expected = [
        (date(2024, 1, day), *counts)
        for day, counts in enumerate(daily_counts, start=1)
    ]
    check(
        activity.user_activity_windows,
        {"events": rows("user_id ts", *events)},
        schema,
        expected,
        week=2,
        month=3,
    )


def test_customer_monthly_scd(check):
    order_values = [
        (1, datetime(2023, 11, 5), "low"),
        (2, datetime(2023, 11, 5), "high"),
    ]
    order_values += [
        (3, datetime(2023, 12, 31), "high"),
        (4, datetime(2024, 3, 1), None),
    ]
    schema = "o_custkey bigint, start_month date, end_month date, priority string, is_active boolean"
    expected = [
        (7, date(2023, 11, 1), date(2023, 12, 1), "high", True),
        (7, date(2024, 1, 1), date(2024, 2, 1), "high", False),
        (7, date(2024, 3, 1), date(2024, 3, 1), None, True),
    ]
    orders = rows("o_orderkey o_orderdate o_orderpriority", *order_values, o_custkey=7)
    check(activity.customer_monthly_scd, {"orders": orders}, schema, expected)
