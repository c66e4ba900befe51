"""Building and extending type-2 slowly changing dimensions.

Intervals are closed at both ends and there is no end-of-time marker. When period ``p`` arrives, an
entity's *open* version is the one that both ends and was stamped in ``p - 1``; if a faulty table has
several, it is the one that starts last. Tracked values are compared exactly, and null equals only null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.folders import materialize
from dimhistory.functions.conditions import any_differs
from dimhistory.operators.mutations import upsert
from dimhistory.operators.periods import (
    build_activity_spans,
    last_period,
    next_period,
    entity_window,
)
from dimhistory.operators.runs import merge_runs
from dimhistory.operators.skew import broadcast_if_small
from dimhistory.specs import Scd2Spec


def scd2_backfill(
    snapshots: DataFrame, spec: Scd2Spec, as_of: int | None = None
) -> DataFrame:
    """One version per run of equal snapshots up to ``as_of``, by default the table's last period.

    A missing snapshot does not break a run. Every version is stamped ``as_of``.
    """
    if as_of is None:
        stamp = last_period(snapshots, spec.period)
    else:
        stamp = F.lit(as_of)
        snapshots = snapshots.filter(F.col(spec.period) <= as_of)
    runs = _merge_versions(
        _snapshots_to_versions(snapshots, spec), spec, bridge_gaps=True
    )
    return runs.withColumn(spec.stamp, stamp)


def scd2_from_states(
    states: DataFrame,
    spec: Scd2Spec,
    period: str,
    active: str,
    *,
    start: int | None = None,
    as_of: int | Column
) -> DataFrame:
    """The backfill of the dense snapshots that ``states`` stand for, without generating them.

    ``states`` has one row per entity and ``period`` with facts. The tracked column ``active`` is
    derived here; all others keep their values while an entity is idle.
    """
    spans = build_activity_spans(
        states, spec.keys, period, start=start, end=as_of
    ).withColumns(
        {
            active: F.col("span.active"),
            spec.start: F.col("span.first"),
            spec.end: F.col("span.last"),
        }
    )
    runs = merge_runs(
        spans, spec.keys, spec.tracked, spec.start, spec.end, bridge_gaps=True
    )
    return runs.withColumn(spec.stamp, F.lit(as_of)).select(*spec.columns)


def scd2_classify_delta(
    versions: DataFrame, snapshots: DataFrame, spec: Scd2Spec, period: int
) -> DataFrame:
    """Pair open versions with the snapshots of ``period``, and say what loading it would do.

    The result has the keys, the structs ``stored`` and ``incoming``, and ``delta_class``:

    * historical: a version that is not open; it has no ``incoming``
    * missing: an open version without a snapshot
    * unchanged or changed: an open version and its entity's snapshot
    * new: a snapshot whose entity has no open version; it has no ``stored``

    Versions that ended earlier pass through without a shuffle.
    """
    fields = [name for name in spec.columns if name not in spec.keys]
    stored = F.struct(*fields).alias("stored")
    reaches = F.col(spec.end).eqNullSafe(period - 1) & F.col(spec.stamp).eqNullSafe(
        period - 1
    )
    starts_last = F.lead(spec.start).over(entity_window(spec.keys, spec.start)).isNull()
    candidates = versions.filter(reaches).select(
        *spec.keys, stored, starts_last.alias("_open")
    )
    arrivals = _snapshots_to_versions(
        snapshots.filter(F.col(spec.period) == period), spec
    )

    delta_class = (
        F.when(F.col("stored").isNull(), "new")
        .when(~F.col("_open"), "historical")
        .when(F.col("incoming").isNull(), "missing")
        .when(
            any_differs(
                (F.col("stored")[name], F.col("incoming")[name])
                for name in spec.tracked
            ),
            "changed",
        )
        .otherwise("unchanged")
    )
    paired = candidates.join(
        arrivals.select(*spec.keys, F.struct(*fields).alias("incoming")),
        list(spec.keys),
        "full_outer",
    ).select(
        *spec.keys,
        delta_class.alias("delta_class"),
        "stored",
        F.when(~F.col("_open").eqNullSafe(False), F.col("incoming")).alias("incoming"),
    )
    ended = versions.filter(~reaches).select(
        *spec.keys, F.lit("historical").alias("delta_class"), stored
    )
    return paired.unionByName(ended, allowMissingColumns=True)


def scd2_increment(
    versions: DataFrame, snapshots: DataFrame, spec: Scd2Spec, period: int
) -> DataFrame:
    """The whole table after one more period, with every row stamped ``period``.

    Unchanged versions grow, changed and new entities get a one-period version, and all else stays.
    """
    unchanged = F.col("delta_class") == "unchanged"
    kept = F.when(
        unchanged, F.col("stored").withField(spec.end, F.lit(period))
    ).otherwise(F.col("stored"))
    added = F.when(~unchanged, F.col("incoming"))
    rows = scd2_classify_delta(versions, snapshots, spec, period).select(
        *spec.keys, F.inline(F.array(kept, added))
    )
    return (
        rows.filter(F.col(spec.start).isNotNull())
        .withColumn(spec.stamp, F.lit(period))
        .select(*spec.columns)
    )


def scd2_upsert_step(
    versions: DataFrame, snapshots: DataFrame, spec: Scd2Spec, period: int
) -> DataFrame:
    """The table after upserting one period on (keys, start); only touched rows are stamped.

    A version that is matched gets a new end and stamp, and keeps all its other values.
    """
    live = is_mutable_version(spec, period)
    classified = scd2_classify_delta(versions.filter(live), snapshots, spec, period)
    start = F.when(
        F.col("delta_class") == "unchanged", F.col("stored")[spec.start]
    ).otherwise(period)
    delta = classified.filter(F.col("incoming").isNotNull()).select(
        *spec.keys,
        *(
            F.col("incoming")[name].alias(name)
            for name in (*spec.carried, *spec.tracked, spec.end, spec.stamp)
        ),
        start.alias(spec.start),
    )
    upserted = upsert(
        versions.filter(live), delta, [*spec.keys, spec.start], [spec.end, spec.stamp]
    )
    return upserted.unionByName(versions.filter(~live))


def scd2_catch_up(
    versions: DataFrame, snapshots: DataFrame, spec: Scd2Spec, first: int, last: int
) -> DataFrame:
    """The table after ``scd2_upsert_step`` for each period from ``first`` through ``last``.

    All periods are merged with the open versions in one shuffle. Only entities that already have a
    version in or after the range, which a small job looks for first, are upserted period by period. A
    repeated snapshot fails the job either way.
    """
    end = F.col(spec.end)
    ahead = versions.filter(
        (F.col(spec.start) >= first)
        | ((end == F.col(spec.stamp)) & end.between(first, last - 1))
    )
    if ahead.isEmpty():
        return _merge_periods(versions, snapshots, spec, first, last)

    keys = list(spec.keys)
    faulty = broadcast_if_small(materialize(ahead.select(*keys).distinct()))
    stepped, arrivals = (
        rows.join(faulty, keys, "left_semi") for rows in (versions, snapshots)
    )
    for period in range(first, last + 1):
        stepped = materialize(scd2_upsert_step(stepped, arrivals, spec, period))
    sound = (rows.join(faulty, keys, "left_anti") for rows in (versions, snapshots))
    return _merge_periods(*sound, spec, first, last).unionByName(stepped)


def is_mutable_version(spec: Scd2Spec, period: int) -> Column:
    """Whether a load of ``period`` or a later one could touch a version."""
    return ((F.col(spec.end) >= period - 1) | (F.col(spec.start) >= period)).eqNullSafe(
        True
    )


def _merge_periods(
    versions: DataFrame, snapshots: DataFrame, spec: Scd2Spec, first: int, last: int
) -> DataFrame:
    reaches = F.col(spec.end).eqNullSafe(first - 1) & F.col(spec.stamp).eqNullSafe(
        first - 1
    )
    arrivals = _snapshots_to_versions(
        snapshots.filter(F.col(spec.period).between(first, last)), spec
    )
    pieces = (
        versions.filter(reaches)
        .unionByName(arrivals)
        .withColumn("_next", next_period(spec.keys, spec.start))
    )
    # Every row passes this filter; evaluating it is what catches a repeated snapshot.
    merged = _merge_versions(
        pieces.filter(~F.col("_next").eqNullSafe(F.col(spec.start))),
        spec,
        bridge_gaps=False,
    )
    return merged.unionByName(versions.filter(~reaches))


def _snapshots_to_versions(snapshots: DataFrame, spec: Scd2Spec) -> DataFrame:
    periods = (
        F.col(spec.period).alias(name) for name in (spec.start, spec.end, spec.stamp)
    )
    return snapshots.select(*spec.carried, *spec.keys, *spec.tracked, *periods)


def _merge_versions(
    versions: DataFrame, spec: Scd2Spec, *, bridge_gaps: bool
) -> DataFrame:
    return merge_runs(
        versions,
        spec.keys,
        spec.tracked,
        spec.start,
        spec.end,
        bridge_gaps=bridge_gaps,
        from_last=[spec.stamp],
    ).select(*spec.columns)
