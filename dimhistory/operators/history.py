"""Query, clean and audit the history arrays of stored snapshots."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.arrays import (
    first_element,
    last_element,
    empty_if_null,
    sort_by_fields,
    starts_with,
)
from dimhistory.functions.measures import growth_ratio
from dimhistory.operators.constraints import find_violations
from dimhistory.operators.feeds import latest_per_key
from dimhistory.operators.periods import last_period, entity_window
from dimhistory.specs import CumulativeSpec, PeriodicSpec


def unnest_history(
    snapshots: DataFrame, keep_cols: Sequence[str], history_col: str
) -> DataFrame:
    """Explode the history to one row per element, with ``keep_cols``, a 1-based ``ordinal`` and its fields.

    A fact appears once for each snapshot that contains it; pass a single snapshot to avoid duplicates.
    """
    elements = snapshots.select(
        *keep_cols, F.posexplode(history_col).alias("_index", "_element")
    )
    return elements.select(
        *keep_cols, (F.col("_index") + 1).alias("ordinal"), "_element.*"
    )


def recover_facts(snapshots: DataFrame, spec: PeriodicSpec) -> DataFrame:
    """Recover one fact per entity and period: the last matching element of the latest snapshot that has one."""
    elements = unnest_history(
        snapshots, [*spec.keys, spec.snapshot_period], spec.history
    )
    # Pack period and ordinal into a bigint rather than a struct to keep the aggregate hash-based.
    recency = F.shiftleft(F.col(spec.snapshot_period).cast("bigint"), 32) + F.col(
        "ordinal"
    )
    with_recency = elements.filter(F.col(spec.period).isNotNull()).withColumn(
        "_recency", recency
    )
    return latest_per_key(with_recency, [*spec.keys, spec.period], "_recency").select(
        *spec.keys, *spec.payload
    )


def first_last_ratio(snapshots: DataFrame, history_col: str, field: str) -> DataFrame:
    """Add the ``first_value`` and ``last_value`` of a history field, and their growth ``ratio``.

    Reads only that field of the arrays and requires no shuffle.
    """
    values = F.col(history_col)[field]
    with_endpoints = snapshots.withColumns(
        {"first_value": first_element(values), "last_value": last_element(values)}
    )
    return with_endpoints.withColumn(
        "ratio", growth_ratio(F.col("first_value"), F.col("last_value"))
    )


def first_last_ratio_topk(
    snapshot: DataFrame, keys: Sequence[str], history_col: str, field: str, k: int
) -> DataFrame:
    """Return the top ``k`` entities of a snapshot by ratio. Null ratios sort first; ties are broken by key."""
    ratios = first_last_ratio(snapshot, history_col, field).select(
        *keys, "first_value", "last_value", "ratio"
    )
    return ratios.orderBy(F.desc_nulls_first("ratio"), *keys).limit(k)


def clean_history(
    snapshots: DataFrame, history_col: str, sort_fields: Sequence[str]
) -> DataFrame:
    """Drop null and duplicate elements and sort the rest by ``sort_fields``, nulls last.

    A null array becomes empty. ``null_elements`` and ``repeated_elements`` count the dropped elements.
    """
    raw_history = empty_if_null(F.col(history_col))
    # array_distinct compares all pairs of structs; after sorting, only adjacent elements need comparing.
    sorted_history = F.col("_ordered")
    deduplicated = F.filter(
        sorted_history,
        lambda element, index: ~element.eqNullSafe(F.get(sorted_history, index - 1)),
    )
    staged = snapshots.withColumn(
        "_ordered", sort_by_fields(F.array_compact(raw_history), sort_fields)
    ).withColumn("_distinct", deduplicated)
    return staged.withColumns(
        {
            history_col: F.col("_distinct"),
            "null_elements": F.array_size(raw_history) - F.array_size(sorted_history),
            "repeated_elements": F.array_size(sorted_history)
            - F.array_size("_distinct"),
        }
    ).drop("_ordered", "_distinct")


def find_covering_periods(snapshots: DataFrame, spec: PeriodicSpec) -> DataFrame:
    """Return each snapshot's keys and period, with its latest covering period (or null) as ``covered_by``.

    A later snapshot covers an earlier one, making it redundant, if it has the same attributes and all its
    non-null history elements. The search runs newest first and usually matches on the first snapshot.
    """
    snapshot = F.struct(
        F.col(spec.snapshot_period).alias("period"),
        F.array_compact(empty_if_null(F.col(spec.history))).alias("elements"),
    )
    newest_first = F.sort_array(F.collect_list(snapshot), asc=False)
    grouped = snapshots.groupBy(*spec.keys, *spec.attributes).agg(
        newest_first.alias("_alike")
    )

    def compute_coverage(current: Column) -> Column:
        def keep_first_match(acc: Column, candidate: Column) -> Column:
            contains_all = F.forall(
                current["elements"],
                lambda element: F.array_contains(candidate["elements"], element),
            )
            return F.coalesce(
                acc,
                F.when(
                    (candidate["period"] > current["period"]) & contains_all,
                    candidate["period"],
                ),
            )

        covering_period = F.aggregate(
            "_alike", F.lit(None).cast("int"), keep_first_match
        )
        return F.struct(
            current["period"].alias(spec.snapshot_period),
            covering_period.alias("covered_by"),
        )

    return grouped.select(*spec.keys, F.inline(F.transform("_alike", compute_coverage)))


def get_latest_elements(
    snapshots: DataFrame, spec: CumulativeSpec, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return the distinct history elements matching ``predicate`` from each entity's latest snapshot with a match.

    Each row also has that snapshot's keys, attributes and period.
    """
    snapshot_cols = [*spec.keys, *spec.attributes, spec.snapshot_period]
    matching = snapshots.select(
        *snapshot_cols, F.filter(spec.history, predicate).alias("_wanted")
    ).filter("size(_wanted) > 0")
    return (
        latest_per_key(matching, spec.keys, spec.snapshot_period)
        .select(*snapshot_cols, F.inline("_wanted"))
        .distinct()
    )


def audit_continuity(snapshots: DataFrame, spec: PeriodicSpec) -> DataFrame:
    """Return one row per snapshot and continuity ``problem``. A null history is treated as empty.

    * missing_next: the entity has no row in the next period, although the table has later periods
    * history_rewritten: the previous period's history is not a prefix of this one
    * wrong_counter: the idle counter is not the number of periods since the latest one in the history
    """
    period = F.col(spec.snapshot_period).cast("bigint")
    history = F.col(spec.history)
    window = entity_window(spec.keys, spec.snapshot_period)
    with_adjacent = snapshots.withColumn(
        spec.history, empty_if_null(history)
    ).withColumns(
        {
            "_has_next": F.lead(period).over(window).eqNullSafe(period + 1),
            "_has_before": F.lag(period).over(window).eqNullSafe(period - 1),
            "_before": F.lag(history).over(window),
        }
    )
    expected_idle = period - F.array_max(history[spec.period])
    checks = {
        "missing_next": ~F.col("_has_next")
        & (period < last_period(snapshots, spec.snapshot_period)),
        "history_rewritten": F.col("_has_before")
        & ~starts_with(history, F.col("_before")),
        "wrong_counter": ~(F.col(spec.idle) == expected_idle).eqNullSafe(True),
    }
    return find_violations(with_adjacent, [*spec.keys, spec.snapshot_period], checks)
