"""Query, audit and repair stored SCD2 tables, which may contain invalid data.

A version is *valid* if its end is non-null and not before its start; invalid versions cover no period.
When several versions of an entity cover a period, the one with the latest start is *effective*.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.functions.conditions import any_differs
from dimhistory.operators.mutations import update_where
from dimhistory.operators.periods import explode_periods, entity_window
from dimhistory.operators.runs import merge_runs
from dimhistory.operators.skew import HotKeys, salted_join
from dimhistory.specs import Scd2Spec


def is_valid_interval(spec: Scd2Spec) -> Column:
    return F.col(spec.end).isNotNull() & (F.col(spec.end) >= F.col(spec.start))


def covers_period(spec: Scd2Spec, period: int | Column) -> Column:
    return (F.col(spec.start) <= period) & (F.col(spec.end) >= period)


def state_as_of(versions: DataFrame, spec: Scd2Spec, period: int) -> DataFrame:
    """Return the version effective in ``period`` for each entity that has one."""
    latest_first = Window.partitionBy(*spec.keys).orderBy(F.desc(spec.start))
    ranked = versions.filter(covers_period(spec, period)).withColumn(
        "_rank", F.row_number().over(latest_first)
    )
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    spec: Scd2Spec,
    period: Column,
    hot: HotKeys | None,
) -> DataFrame:
    """Left join each row to its entity's version covering ``period``. Versions must not overlap.

    This is an equi-join on the keys with a range predicate, so versions are not exploded to
    periods. ``hot`` holds the hot keys of ``df``.
    """
    return salted_join(
        df, versions, spec.keys, hot, "left", covers_period(spec, period)
    )


def resolve_overlaps(versions: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Trim versions to their effective intervals, so that an entity's versions never overlap.

    A long version interrupted by a shorter one is split into two segments.
    """
    start, end = F.col(spec.start), F.col(spec.end)
    window = entity_window(spec.keys, spec.start)
    valid_versions = versions.filter(is_valid_interval(spec)).withColumn(
        "_limit", F.lead(spec.start).over(window) - 1
    )

    # A version is effective until it ends or the next one starts. Any periods left before the next start
    # fall back to earlier versions that overlap their successors, latest first. Usually there are none.
    version = F.struct(*versions.columns)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    overlapping = F.collect_list(F.when(end > F.col("_limit"), version)).over(
        preceding_window
    )
    with_candidates = valid_versions.select(
        start.alias("_start"),
        "_limit",
        F.concat(F.array(version), F.reverse(overlapping)).alias("_queue"),
    )
    candidates = with_candidates.select(
        "*", F.posexplode_outer("_queue").alias("_turn", "_version")
    )
    covered_through = F.array_max(F.slice(F.col("_queue")[spec.end], 1, F.col("_turn")))
    segments = candidates.select(
        "_version.*",
        F.greatest("_start", covered_through.cast("bigint") + 1).alias("_from"),
        F.least("_limit", F.col("_version")[spec.end]).alias("_through"),
    ).filter(F.col("_from") <= F.col("_through"))
    resolved = segments.withColumns(
        {spec.start: F.col("_from").cast("int"), spec.end: F.col("_through")}
    )
    return resolved.select(*versions.columns)


def expand_to_periods(
    versions: DataFrame, spec: Scd2Spec, period_col: str
) -> DataFrame:
    """Return one row per entity and covered period (``period_col``), with the effective version's values."""
    periods = explode_periods(F.col(spec.start), F.col(spec.end))
    return (
        resolve_overlaps(versions, spec)
        .withColumn(period_col, periods)
        .drop(spec.start, spec.end)
    )


def intersect_histories(
    left: DataFrame, left_spec: Scd2Spec, right: DataFrame, right_spec: Scd2Spec
) -> DataFrame:
    """Combine the tracked values of two histories over the periods both cover, merged into maximal runs.

    The inputs must have the same keys and distinct tracked column names. The result uses the interval
    columns of ``left``. Versions are matched by an equi-join on the keys, never exploded to periods.
    """
    keys = list(left_spec.keys)
    start = left_spec.start
    end = left_spec.end

    def get_effective_versions(versions: DataFrame, spec: Scd2Spec) -> DataFrame:
        return resolve_overlaps(
            versions.select(*keys, spec.start, spec.end, *spec.tracked), spec
        )

    right_versions = get_effective_versions(right, right_spec).withColumnsRenamed(
        {right_spec.start: "_start", right_spec.end: "_end"}
    )
    overlap = {start: F.greatest(start, "_start"), end: F.least(end, "_end")}
    segments = (
        get_effective_versions(left, left_spec)
        .join(right_versions, keys)
        .withColumns(overlap)
        .filter(F.col(start) <= F.col(end))
    )
    tracked = [*left_spec.tracked, *right_spec.tracked]
    return merge_runs(segments, keys, tracked, start, end, bridge_gaps=False).select(
        *keys, start, end, *tracked
    )


def audit_intervals(versions: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Return the versions that have a ``problem``, checked against the entity's earlier valid versions.

    * bad_interval: its end is null or before its start
    * overlap: it starts on or before the latest end of the earlier versions
    * gap: at least one period lies between that end and its start
    * unmerged: it starts right after that end, with the same tracked values as the previous version
    """
    start = F.col(spec.start)
    is_valid = is_valid_interval(spec)
    preceding_window = entity_window(spec.keys, spec.start).rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_previous = versions.withColumns(
        {
            "_reach": F.max(F.when(is_valid, F.col(spec.end))).over(preceding_window),
            "_before": F.last(
                F.when(is_valid, F.struct(*spec.tracked)), ignorenulls=True
            ).over(preceding_window),
        }
    )
    has_changed = any_differs(
        (F.col(name), F.col("_before")[name]) for name in spec.tracked
    )
    problem = (
        F.when(~is_valid, "bad_interval")
        .when(start <= F.col("_reach"), "overlap")
        .when(start > F.col("_reach") + 1, "gap")
        .when(F.col("_before").isNotNull() & ~has_changed, "unmerged")
    )
    return with_previous.select(*versions.columns, problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def repair_intervals(versions: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Trim each valid version to end before the next starts, then merge adjacent versions with equal tracked values.

    Gaps are preserved. ``pieces`` counts the versions that were merged into each row.
    """
    next_start = F.lead(spec.start).over(entity_window(spec.keys, spec.start))
    trimmed = versions.filter(is_valid_interval(spec)).withColumn(
        spec.end, F.least(spec.end, next_start - 1)
    )
    merged = merge_runs(
        trimmed,
        spec.keys,
        spec.tracked,
        spec.start,
        spec.end,
        bridge_gaps=False,
        from_last=[spec.stamp],
    )
    return merged.select(*versions.columns, F.col("run_rows").alias("pieces"))


def roll_back(versions: DataFrame, spec: Scd2Spec, period: int) -> DataFrame:
    """Return the table as if nothing after ``period`` had been loaded. Invalid data is not repaired."""
    rolled_back = versions.filter(F.col(spec.start) <= period)
    for name in (spec.end, spec.stamp):
        rolled_back = update_where(
            rolled_back, F.col(name) > period, {name: F.lit(period)}
        )
    return rolled_back


def diff_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the versions found in only one of two histories, with ``outcome`` set to withdrawn or added."""
    signed = old.withColumn("_sign", F.lit(-1)).unionByName(
        new.withColumn("_sign", F.lit(1))
    )
    unmatched = (
        signed.groupBy(*old.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter(F.col("_sign") != 0)
    )
    return unmatched.select(
        *old.columns,
        F.when(F.col("_sign") < 0, "withdrawn").otherwise("added").alias("outcome")
    )


def apply_version_changes(
    versions: DataFrame, changes: DataFrame, spec: Scd2Spec
) -> DataFrame:
    """Apply the output of ``diff_versions`` to a history."""
    key = [*spec.keys, spec.start]
    withdrawn = changes.filter(F.col("outcome") == "withdrawn").select(*key)
    added = changes.filter(F.col("outcome") == "added").drop("outcome")
    return added.unionByName(versions.join(withdrawn, key, "left_anti"))
