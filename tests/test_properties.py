"""Property-based tests comparing the operators with brute-force Python reference implementations.

Each example contains many independent random entities, so one Spark job covers many cases.
"""

from itertools import groupby

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from dimhistory import PeriodicSpec, Scd2Spec, Tiers
from dimhistory.operators.cumulative import cumulative_backfill, cumulative_step
from dimhistory.operators.intervals import (
    apply_version_changes,
    audit_intervals,
    expand_to_periods,
    repair_intervals,
    roll_back,
    diff_versions,
)
from dimhistory.operators.scd2 import (
    scd2_backfill,
    scd2_catch_up,
    scd2_from_states,
    scd2_increment,
)
from tests.support import assert_same_rows, create_df, collect_sorted_tuples

hypothesis_settings = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

LAST_PERIOD = 7
PERIODS = st.integers(0, LAST_PERIOD)
VALUES = st.sampled_from(["A", "A", "B", None])

SCD2_SPEC = Scd2Spec(keys=("id",), period="period", tracked=("value",))
SNAPSHOT_SCHEMA = "id int, value string, period int"
VERSION_SCHEMA = (
    "id int, value string, start_period int, end_period int, loaded_period int"
)

MODEL = PeriodicSpec(
    keys=("id",),
    period="period",
    attributes=("note",),
    payload=("period", "score"),
    measure="score",
    tiers=Tiers(bands=(("high", 1),), default="low"),
)
FACT_SCHEMA = "id int, period int, note string, score int"


def entities(strategy):
    return st.lists(strategy, min_size=40, max_size=40)


timelines = st.dictionaries(PERIODS, VALUES, min_size=2)
dense_timelines = st.lists(VALUES, min_size=1, max_size=LAST_PERIOD + 1).map(
    lambda values: dict(zip(range(LAST_PERIOD, -1, -1), values))
)
fact_timelines = st.dictionaries(
    PERIODS, st.tuples(VALUES, st.sampled_from([None, 1, 2])), min_size=1
)
loaded_periods = st.sampled_from([None, 3, 3, 3, 4, 5])
invalid_histories = st.dictionaries(
    PERIODS, st.tuples(VALUES, PERIODS | loaded_periods, loaded_periods), min_size=1
)


def snapshot_rows(entity_timelines):
    return [
        (key, value, period)
        for key, timeline in enumerate(entity_timelines)
        for period, value in timeline.items()
    ]


def build_version_rows(histories):
    return [
        (key, value, start, end, loaded_period)
        for key, history in enumerate(histories)
        for start, (value, end, loaded_period) in history.items()
    ]


def build_fact_rows(entity_facts):
    return [
        (key, period, *fact)
        for key, facts_by_period in enumerate(entity_facts)
        for period, fact in facts_by_period.items()
    ]


def reference_upsert(history, timeline, first):
    history = dict(history)
    for period in sorted(period for period in timeline if period >= first):
        open_starts = [
            start
            for start, (_, end, loaded_period) in history.items()
            if end == loaded_period == period - 1
        ]
        unchanged = open_starts and history[max(open_starts)][0] == timeline[period]
        start = max(open_starts) if unchanged else period
        history[start] = (
            history[start][0] if start in history else timeline[period],
            period,
            period,
        )
    return history


@hypothesis_settings
@given(entities(fact_timelines))
def test_cumulative_snapshots_contain_all_facts_to_date(spark, entity_facts):
    expected = []
    for key, facts_by_period in enumerate(entity_facts):
        for period in range(min(facts_by_period), LAST_PERIOD + 1):
            active_periods = sorted(p for p in facts_by_period if p <= period)
            notes = [
                facts_by_period[p][0]
                for p in active_periods
                if facts_by_period[p][0] is not None
            ]
            history = [(p, facts_by_period[p][1]) for p in active_periods]
            tier = "high" if facts_by_period[active_periods[-1]][1] == 2 else "low"
            periods_since_active = period - active_periods[-1]
            expected.append(
                (
                    key,
                    notes[-1] if notes else None,
                    history,
                    tier,
                    periods_since_active,
                    periods_since_active == 0,
                    period,
                )
            )

    facts_df = create_df(spark, FACT_SCHEMA, build_fact_rows(entity_facts))
    snapshots_df = cumulative_backfill(facts_df.repartition(3), MODEL, end=LAST_PERIOD)
    assert_same_rows(snapshots_df, expected)
    assert_same_rows(
        cumulative_step(snapshots_df, facts_df, MODEL, 4),
        [row for row in expected if row[-1] == 4],
    )


@hypothesis_settings
@given(entities(timelines))
def test_backfill_merges_consecutive_equal_values(spark, entity_timelines):
    expected = []
    for key, timeline in enumerate(entity_timelines):
        for value, group in groupby(sorted(timeline), timeline.get):
            periods = list(group)
            expected.append((key, value, periods[0], periods[-1], LAST_PERIOD))
    assert_same_rows(
        scd2_backfill(
            create_df(spark, SNAPSHOT_SCHEMA, snapshot_rows(entity_timelines)),
            SCD2_SPEC,
            LAST_PERIOD,
        ),
        expected,
    )


@hypothesis_settings
@given(entities(dense_timelines))
def test_scd2_load_strategies_agree_on_dense_snapshots(spark, entity_timelines):
    snapshots_df = create_df(spark, SNAPSHOT_SCHEMA, snapshot_rows(entity_timelines))
    full_df = scd2_backfill(snapshots_df, SCD2_SPEC, LAST_PERIOD)
    partial_df = scd2_backfill(snapshots_df, SCD2_SPEC, 3)

    assert_same_rows(
        scd2_increment(
            scd2_backfill(snapshots_df, SCD2_SPEC, LAST_PERIOD - 1),
            snapshots_df,
            SCD2_SPEC,
            LAST_PERIOD,
        ),
        full_df,
    )
    caught_up_df = scd2_catch_up(partial_df, snapshots_df, SCD2_SPEC, 4, LAST_PERIOD)
    assert_same_rows(caught_up_df.drop(SCD2_SPEC.stamp), full_df.drop(SCD2_SPEC.stamp))
    assert_same_rows(roll_back(caught_up_df, SCD2_SPEC, 3), partial_df)
    assert_same_rows(
        expand_to_periods(full_df, SCD2_SPEC, "period").select(*snapshots_df.columns),
        snapshots_df,
    )
    assert audit_intervals(full_df, SCD2_SPEC).isEmpty()


@hypothesis_settings
@given(entities(fact_timelines))
def test_scd2_from_sparse_states_matches_dense_backfill(spark, entity_facts):
    spec = Scd2Spec(
        keys=("id",),
        period=MODEL.snapshot_period,
        tracked=("tier", "is_active"),
        carried=("note",),
    )
    snapshots_df = cumulative_backfill(
        create_df(spark, FACT_SCHEMA, build_fact_rows(entity_facts)),
        MODEL,
        end=LAST_PERIOD,
    )
    states_df = snapshots_df.filter("is_active").drop("is_active")
    assert_same_rows(
        scd2_from_states(states_df, spec, spec.period, "is_active", start=2, as_of=6),
        scd2_backfill(snapshots_df.filter(f"{spec.period} >= 2"), spec, 6),
    )


@hypothesis_settings
@given(entities(invalid_histories), entities(timelines))
def test_catch_up_matches_sequential_upserts_on_invalid_histories(
    spark, histories, entity_timelines
):
    without_future_versions = [
        {
            start: version
            for start, version in history.items()
            if start <= 3 and version[2] in (None, 3)
        }
        for history in histories
    ]
    with_future_open_version = [
        history | {LAST_PERIOD + 1: ("A", 3, 3)}
        for history in without_future_versions[:20]
    ] + without_future_versions[20:]
    snapshots_df = create_df(spark, SNAPSHOT_SCHEMA, snapshot_rows(entity_timelines))
    for existing_histories in (
        histories,
        without_future_versions,
        with_future_open_version,
    ):
        caught_up_df = scd2_catch_up(
            create_df(spark, VERSION_SCHEMA, build_version_rows(existing_histories)),
            snapshots_df,
            SCD2_SPEC,
            4,
            LAST_PERIOD,
        )
        assert_same_rows(
            caught_up_df,
            build_version_rows(
                reference_upsert(*pair, first=4)
                for pair in zip(existing_histories, entity_timelines)
            ),
        )


@hypothesis_settings
@given(entities(invalid_histories))
def test_expand_to_periods_resolves_overlaps_by_latest_start(spark, histories):
    expected_values = {
        (key, period): value
        for key, value, start, end, _ in sorted(
            build_version_rows(histories), key=lambda row: row[2]
        )
        if end is not None
        for period in range(start, end + 1)
    }
    expanded_df = expand_to_periods(
        create_df(spark, VERSION_SCHEMA, build_version_rows(histories)),
        SCD2_SPEC,
        "period",
    )
    assert_same_rows(
        expanded_df.select("id", "period", "value"),
        [(*key_period, value) for key_period, value in expected_values.items()],
    )


@hypothesis_settings
@given(entities(invalid_histories))
def test_repair_leaves_only_gaps_and_is_idempotent(spark, histories):
    repaired_df = repair_intervals(
        create_df(spark, VERSION_SCHEMA, build_version_rows(histories)), SCD2_SPEC
    ).drop("pieces")
    assert set(
        collect_sorted_tuples(audit_intervals(repaired_df, SCD2_SPEC), "problem")
    ) <= {("gap",)}
    assert_same_rows(
        repair_intervals(repaired_df, SCD2_SPEC).drop("pieces"), repaired_df
    )


@hypothesis_settings
@given(entities(timelines), entities(timelines))
def test_applying_diff_to_old_history_reproduces_new_history(
    spark, old_timelines, new_timelines
):
    old_df, new_df = (
        scd2_backfill(
            create_df(spark, SNAPSHOT_SCHEMA, snapshot_rows(entity_timelines)),
            SCD2_SPEC,
            LAST_PERIOD,
        )
        for entity_timelines in (old_timelines, old_timelines[:20] + new_timelines[20:])
    )
    changes_df = diff_versions(old_df, new_df)
    assert changes_df.filter("id < 20").isEmpty()
    assert_same_rows(apply_version_changes(old_df, changes_df, SCD2_SPEC), new_df)
