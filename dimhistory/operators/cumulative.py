"""Cumulative snapshots of facts that occur at most once per entity and period.

An entity has a snapshot in every period from its first fact onward. Each contains the latest non-null
value of each attribute, an array of all facts to date, the tier of the latest fact, and the number of
idle periods. Applying ``cumulative_step`` to each period in order is equivalent to ``cumulative_backfill``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.folders import materialize
from dimhistory.functions.arrays import last_element, empty_if_null
from dimhistory.functions.measures import classify_tiers
from dimhistory.operators.periods import (
    activity_flag,
    densify_periods,
    explode_periods,
    last_period,
    periods_since_active,
    running_window,
    entity_window,
)
from dimhistory.operators.skew import broadcast_if_small
from dimhistory.specs import PeriodicSpec


def cumulative_backfill(
    facts: DataFrame,
    spec: PeriodicSpec,
    *,
    start: int | None = None,
    end: int | Column | None = None,
    lagged: bool = False,
) -> DataFrame:
    """Build all snapshots from ``start`` through ``end``, which default to the range of the facts.

    Histories always begin at an entity's first fact. The facts are shuffled once, and the arrays
    are built after that shuffle. With ``lagged``, the activity flag describes the previous period.
    """
    window = running_window(spec.keys, spec.period)
    states = facts.select(
        *spec.keys,
        spec.period,
        *(
            F.last(name, ignorenulls=True).over(window).alias(name)
            for name in spec.attributes
        ),
        F.collect_list(F.struct(*spec.payload)).over(window).alias(spec.history),
        classify_tiers(F.col(spec.measure), spec.tiers).alias(spec.tier),
    )
    end = last_period(facts, spec.period) if end is None else end
    return densify_periods(states, spec.keys, spec.period, start=start, end=end).select(
        *spec.keys,
        *spec.attributes,
        spec.history,
        spec.tier,
        periods_since_active(spec.period).alias(spec.idle),
        activity_flag(spec.period, lagged=lagged).alias(spec.active),
        F.col(spec.period).alias(spec.snapshot_period),
    )


def cumulative_step(
    snapshots: DataFrame,
    facts: DataFrame,
    spec: PeriodicSpec,
    period: int,
    *,
    lagged: bool = False,
) -> DataFrame:
    """Build the snapshot for ``period`` from its facts and the previous snapshot.

    Entities without a fact are carried forward. A stored null history is treated as empty, and a stored
    null idle counter as 0.
    """
    return prepare_cumulative_step(spec, lagged=lagged)(snapshots, facts, period)


def prepare_cumulative_step(
    spec: PeriodicSpec, *, lagged: bool = False
) -> Callable[[DataFrame, DataFrame, int], DataFrame]:
    """Return a ``cumulative_step`` function that reuses its expressions and generated code across periods."""
    element = F.struct(*spec.payload)
    has_fact = F.col("_element").isNotNull()
    history = empty_if_null(F.col(f"old.{spec.history}"))
    old_idle = F.coalesce(F.col(f"old.{spec.idle}"), F.lit(0))
    new_tier = classify_tiers(F.col(f"new.{spec.measure}"), spec.tiers)
    old_period = F.col(f"old.{spec.snapshot_period}")
    new_period = F.col(f"new.{spec.period}")
    columns = [
        *spec.keys,
        *(
            F.coalesce(f"new.{name}", f"old.{name}").alias(name)
            for name in spec.attributes
        ),
        F.when(has_fact, F.concat(history, F.array("_element")))
        .otherwise(history)
        .alias(spec.history),
        F.when(has_fact, new_tier)
        .otherwise(F.col(f"old.{spec.tier}"))
        .alias(spec.tier),
        F.when(has_fact, 0).otherwise(old_idle + 1).alias(spec.idle),
        (old_idle == 0 if lagged else has_fact).alias(spec.active),
        F.coalesce(new_period, old_period + 1).alias(spec.snapshot_period),
    ]

    def apply_step(snapshots: DataFrame, facts: DataFrame, period: int) -> DataFrame:
        old_snapshot = snapshots.alias("old").filter(old_period == period - 1)
        new_facts = (
            facts.withColumn("_element", element)
            .alias("new")
            .filter(new_period == period)
        )
        return old_snapshot.join(new_facts, list(spec.keys), "full_outer").select(
            *columns
        )

    return apply_step


def rebuild_missing_snapshots(snapshots: DataFrame, spec: PeriodicSpec) -> DataFrame:
    """Return the snapshots missing from a stored table, rebuilt from the adjacent snapshots.

    The snapshot before each gap is rolled forward with the missing periods' facts, taken from the
    history after the gap. Gaps are detected from the keys alone, so only the arrays of rows
    adjacent to a gap are shuffled.
    """
    keys = list(spec.keys)
    period = F.col(spec.snapshot_period)
    next_period = F.lead(period).over(entity_window(keys, spec.snapshot_period))
    right_bound = F.coalesce(
        next_period, last_period(snapshots, spec.snapshot_period) + 1
    )
    bounds = snapshots.select(*keys, period.alias("_left"), right_bound.alias("_right"))
    gaps = broadcast_if_small(materialize(bounds.filter("_right > _left + 1")))

    def get_adjacent_snapshots(bound_col: str) -> DataFrame:
        return snapshots.join(
            gaps.withColumn(spec.snapshot_period, F.col(bound_col)),
            [*keys, spec.snapshot_period],
        )

    next_histories = get_adjacent_snapshots("_right").select(
        *keys, "_left", F.col(spec.history).alias("_later")
    )
    gap_facts = F.filter(
        empty_if_null(F.col("_later")),
        lambda fact: fact[spec.period].between(F.col("_left") + 1, period),
    )
    filled = (
        get_adjacent_snapshots("_left")
        .join(next_histories, [*keys, "_left"], "left")
        .withColumn(
            spec.snapshot_period,
            explode_periods(F.col("_left") + 1, F.col("_right") - 1),
        )
        .withColumn("_missed", gap_facts)
    )

    latest_fact = last_element(F.col("_missed"))
    rebuilt_columns = {
        spec.history: F.concat(empty_if_null(F.col(spec.history)), "_missed"),
        spec.tier: F.when(latest_fact.isNull(), F.col(spec.tier)).otherwise(
            classify_tiers(latest_fact[spec.measure], spec.tiers)
        ),
        spec.idle: F.coalesce(
            period - latest_fact[spec.period],
            F.zeroifnull(spec.idle) + period - F.col("_left"),
        ),
        spec.active: latest_fact[spec.period].eqNullSafe(period),
    }
    return filled.withColumns(rebuilt_columns).select(*snapshots.columns)
