"""Cumulative snapshots of events, with any number of facts per entity and period.

A snapshot contains the entity's facts to date, their running mean and the tier of that mean. Facts are
aggregated to one row per entity and period before windowing. History arrays are never truncated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.arrays import array_sum, empty_if_null
from dimhistory.functions.measures import (
    classify_mean,
    mean_from_total,
    to_scaled_measure,
)
from dimhistory.operators.constraints import find_violations
from dimhistory.operators.periods import (
    activity_flag,
    densify_periods,
    explode_periods,
    last_period,
    running_window,
    unbounded_window,
)
from dimhistory.operators.skew import HotKeys
from dimhistory.specs import EventSpec


def compute_running_states(
    facts: DataFrame, spec: EventSpec, *, start: int | None = None
) -> DataFrame:
    """Compute running aggregates for each entity and period with facts, without building history arrays.

    Besides the attributes, mean and tier, each row has ``history_size`` and ``latest``, a struct of
    the ``spec.order`` values of the period's last fact. Facts before ``start`` produce rows but are
    excluded from the running totals. Null attributes are forward-filled, then backward-filled.
    """
    return _with_running_aggregates(
        facts.groupBy(*spec.keys, spec.period).agg(*_partial_aggregates(spec)),
        spec,
        start,
    )


def cumulative_window_backfill(
    facts: DataFrame,
    spec: EventSpec,
    *,
    start: int | None = None,
    end: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build all snapshots from ``start`` through ``end``, which default to the range of the facts.

    Histories begin at ``start``. Normally one task builds all of an entity's arrays, after the last
    shuffle. For ``hot`` keys, the work is distributed across tasks by snapshot period.
    """
    keys, period = list(spec.keys), F.col(spec.period)
    end_period = last_period(facts, spec.period) if end is None else F.lit(end)
    in_range = period.between(
        F.coalesce(F.lit(start), period), F.coalesce(F.lit(end), period)
    )

    non_hot_facts = facts if hot is None else facts.filter(~hot.is_hot)
    per_period = non_hot_facts.groupBy(*keys, period).agg(
        *_partial_aggregates(spec), _elements(spec, in_range)
    )
    history = F.flatten(
        F.collect_list("_elements").over(running_window(keys, spec.period))
    )
    snapshots = _build_snapshots(
        _with_running_aggregates(per_period, spec, start).withColumn(
            spec.history, history
        ),
        spec,
        start,
        end_period,
    )
    if hot is None:
        return snapshots
    return snapshots.unionByName(
        backfill_hot_keys(facts.filter(hot.is_hot), spec, start=start, end=end_period)
    )


def backfill_hot_keys(
    facts: DataFrame, spec: EventSpec, *, start: int | None = None, end: int | Column
) -> DataFrame:
    """Build the ``cumulative_window_backfill`` snapshots for facts already filtered to hot keys."""
    keys = list(spec.keys)
    period = F.col(spec.period)
    end_period = F.lit(end)
    in_range = period.between(F.coalesce(F.lit(start), period), end_period)
    per_period = facts.filter(in_range).groupBy(*keys, period).agg(_elements(spec))
    exploded = per_period.withColumn(
        spec.snapshot_period, explode_periods(period, end_period)
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct(period, "_elements")))
    histories = exploded.groupBy(*keys, spec.snapshot_period).agg(
        F.flatten(sorted_chunks["_elements"]).alias("_history")
    )
    states = compute_running_states(facts, spec, start=start).withColumn(
        spec.history, F.array()
    )
    snapshots = _build_snapshots(states, spec, start, end_period).join(
        histories, [*keys, spec.snapshot_period], "left"
    )
    return snapshots.withColumn(spec.history, empty_if_null(F.col("_history"))).drop(
        "_history"
    )


def cumulative_window_step(
    snapshots: DataFrame, facts: DataFrame, spec: EventSpec, period: int
) -> DataFrame:
    """Build the snapshot for ``period`` from its facts and the previous snapshot.

    The mean is recomputed from the full history because the stored mean has lost precision. Null
    elements of stored arrays are dropped.
    """
    old_snapshot = snapshots.filter(F.col(spec.snapshot_period) == period - 1)
    new_aggregates = (
        facts.filter(F.col(spec.period) == period)
        .groupBy(*spec.keys)
        .agg(*_partial_aggregates(spec), _elements(spec))
    )

    old_history = empty_if_null(F.col(f"old.{spec.history}"))
    old_total, old_count = _array_totals(old_history, spec)
    joined = old_snapshot.alias("old").join(
        new_aggregates.alias("new"), list(spec.keys), "full_outer"
    )
    merged = joined.select(
        *(
            F.coalesce(f"new.{name}", f"old.{name}").alias(name)
            for name in spec.attributes
        ),
        *spec.keys,
        F.concat(F.array_compact(old_history), empty_if_null(F.col("_elements"))).alias(
            spec.history
        ),
        F.col("_elements").isNotNull().alias(spec.active),
        (old_total + F.zeroifnull("new._total")).alias("_total"),
        (old_count + F.zeroifnull("new._count")).alias("_count"),
    )
    return merged.withColumns(_mean_and_tier(spec)).select(
        *spec.attributes,
        *spec.keys,
        spec.history,
        spec.mean,
        spec.tier,
        spec.active,
        F.lit(period).alias(spec.snapshot_period),
    )


def audit_derived_columns(
    snapshots: DataFrame, spec: EventSpec, tolerance: float
) -> DataFrame:
    """Validate derived columns against the history array, returning one row per snapshot and ``problem``.

    The problems are wrong_mean (off by more than ``tolerance``), wrong_class and wrong_activity. A null
    history is treated as empty and a null flag as false.
    """
    history = empty_if_null(F.col(spec.history))
    total, count = _array_totals(history, spec)
    expected = _mean_and_tier(spec)
    mean = F.col(spec.mean)
    mean_matches = F.coalesce(
        F.abs(mean - expected[spec.mean]) <= tolerance,
        mean.eqNullSafe(expected[spec.mean]),
    )
    has_fact = F.array_contains(history[spec.period], F.col(spec.snapshot_period))
    checks = {
        "wrong_mean": ~mean_matches,
        "wrong_class": ~F.col(spec.tier).eqNullSafe(expected[spec.tier]),
        "wrong_activity": F.col(spec.active).eqNullSafe(True)
        != has_fact.eqNullSafe(True),
    }
    with_totals = snapshots.withColumns({"_total": total, "_count": count})
    return find_violations(with_totals, [*spec.keys, spec.snapshot_period], checks)


def _build_snapshots(
    states: DataFrame, spec: EventSpec, start: int | None, end: Column
) -> DataFrame:
    return densify_periods(states, spec.keys, spec.period, start=start, end=end).select(
        *spec.attributes,
        *spec.keys,
        spec.history,
        spec.mean,
        spec.tier,
        activity_flag(spec.period).alias(spec.active),
        F.col(spec.period).alias(spec.snapshot_period),
    )


def _array_totals(history: Column, spec: EventSpec) -> tuple[Column, Column]:
    """Return the scaled sum and the count of the non-null measures in a history array."""
    values = F.transform(
        history[spec.measure], lambda value: to_scaled_measure(value, spec.decimals)
    )
    return array_sum(
        values, "double" if spec.decimals is None else "bigint"
    ), F.array_size(F.array_compact(values))


def _partial_aggregates(spec: EventSpec) -> list[Column]:
    """Return the fact aggregates that support map-side partial aggregation."""
    value = to_scaled_measure(F.col(spec.measure), spec.decimals)
    return [
        *(F.max(name).alias(name) for name in spec.attributes),
        F.count("*").alias("history_size"),
        F.sum(value).alias("_total"),
        F.count(value).alias("_count"),
        F.max(F.struct(*spec.order)).alias("latest"),
    ]


def _elements(spec: EventSpec, condition: Column | bool = True) -> Column:
    """Collect the payloads of facts matching ``condition`` into an array sorted by ``spec.order``."""
    sortable_element = F.when(
        F.lit(condition),
        F.struct(*spec.order, F.struct(*spec.payload).alias("_element")),
    )
    return F.sort_array(F.collect_list(sortable_element))["_element"].alias("_elements")


def _with_running_aggregates(
    per_period: DataFrame, spec: EventSpec, start: int | None
) -> DataFrame:
    window = running_window(spec.keys, spec.period)
    full_window = unbounded_window(spec.keys, spec.period)
    in_range = F.lit(True) if start is None else F.col(spec.period) >= start
    running_columns = {
        name: F.sum(F.when(in_range, F.col(name)).otherwise(0)).over(window)
        for name in ("history_size", "_total", "_count")
    }
    for name in spec.attributes:
        running_columns[name] = F.coalesce(
            F.last(name, ignorenulls=True).over(window),
            F.first(name, ignorenulls=True).over(full_window),
        )
    return (
        per_period.withColumns(running_columns)
        .withColumns(_mean_and_tier(spec))
        .drop("_total", "_count")
    )


def _mean_and_tier(spec: EventSpec) -> dict[str, Column]:
    total, count = F.col("_total"), F.col("_count")
    return {
        spec.mean: mean_from_total(total, count, spec.decimals),
        spec.tier: classify_mean(total, count, spec.decimals, spec.tiers),
    }
