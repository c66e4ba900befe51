"""Period utilities: bounds, the latest snapshot, and forward-filling an entity's inactive periods.

A *state* table has one row per entity and period in which the entity had facts. It is much smaller
than the dense snapshots, so running aggregates are computed on it, and inactive periods are generated
afterwards without a join or another shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

LAST_ACTIVE = "_last_active"
ACTIVE_BEFORE = "_active_before"


def entity_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``order_col``."""
    return Window.partitionBy(*keys).orderBy(order_col)


def running_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    """Return a window over an entity's rows up to and including the current row."""
    return entity_window(keys, order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def unbounded_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    """Return a window over all of an entity's rows, sharing the sort of the two windows above."""
    return entity_window(keys, order_col).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def global_running_window(period_col: str) -> WindowSpec:
    """Return an unpartitioned running window. It runs in a single task, so use it only with one row per period."""
    return Window.orderBy(period_col)


def next_period(keys: Sequence[str], period_col: str) -> Column:
    """Return the period of the entity's next row. Fails the job on a duplicate (entity, period)."""
    lead_period = F.lead(period_col).over(entity_window(keys, period_col))
    error_message = F.concat(
        F.lit("repeated key: "), F.struct(*keys, period_col).cast("string")
    )
    return F.when(
        lead_period == F.col(period_col), F.raise_error(error_message)
    ).otherwise(lead_period)


def period_series(
    spark: SparkSession, output_col: str, first: int, last: int
) -> DataFrame:
    """Return one row per period from ``first`` through ``last``, or no rows if ``first > last``."""
    return spark.range(first, last + 1, numPartitions=1).select(
        F.col("id").cast("int").alias(output_col)
    )


def explode_periods(first: Column, last: Column) -> Column:
    """Explode into one row per period from ``first`` through ``last``, or no rows if ``first > last``."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def get_period_bounds(df: DataFrame, period_col: str) -> tuple[int | None, int | None]:
    """Return the minimum and maximum period, both None if no row has one. Triggers a Spark job."""
    return tuple(df.agg(F.min(period_col), F.max(period_col)).first())


def last_period(df: DataFrame, period_col: str) -> Column:
    """Return the maximum period as a scalar subquery."""
    return df.agg(F.max(period_col)).scalar()


def get_latest_snapshot(snapshots: DataFrame, period_col: str) -> DataFrame:
    """Return the rows for the latest period in the whole table."""
    return snapshots.filter(F.col(period_col) == last_period(snapshots, period_col))


def densify_periods(
    states: DataFrame,
    keys: Sequence[str],
    period_col: str,
    *,
    start: int | None = None,
    end: int | Column
) -> DataFrame:
    """Forward-fill each state through the inactive periods that follow it.

    The result has one row per entity and period, from its first state (or ``start``, if later)
    through ``end``. ``periods_since_active`` and ``activity_flag`` can be evaluated on it.
    """
    with_previous = states.withColumn(
        ACTIVE_BEFORE, F.lag(period_col).over(entity_window(keys, period_col))
    )
    ranges = _with_effective_range(
        with_previous, keys, period_col, start, end
    ).withColumnRenamed(period_col, LAST_ACTIVE)
    return ranges.withColumn(
        period_col, explode_periods(F.col("_from"), F.col("_through"))
    ).drop("_from", "_through")


def periods_since_active(period_col: str) -> Column:
    """Return the number of periods since the entity's last fact (0 in an active period)."""
    return F.col(period_col) - F.col(LAST_ACTIVE)


def activity_flag(period_col: str, *, lagged: bool = False) -> Column:
    """Return whether the entity has a fact in this period or, if ``lagged``, in the previous period.

    The lagged flag is true on an entity's first row.
    """
    inactive_periods = periods_since_active(period_col)
    if not lagged:
        return inactive_periods == 0
    is_consecutive = F.coalesce(
        F.col(period_col) - F.col(ACTIVE_BEFORE) == 1, F.lit(True)
    )
    return F.when(inactive_periods == 0, is_consecutive).otherwise(
        inactive_periods == 1
    )


def build_activity_spans(
    states: DataFrame,
    keys: Sequence[str],
    period_col: str,
    *,
    start: int | None = None,
    end: int | Column
) -> DataFrame:
    """Return the timeline of ``densify_periods`` as intervals, with at most two rows per state.

    Each row has a ``span`` struct of ``first``, ``last`` and ``active``. One row covers the state's
    own period and the other covers all inactive periods that follow it.
    """

    def make_span(first: Column, last: Column, active: bool) -> Column:
        return F.struct(
            first.alias("first"), last.alias("last"), F.lit(active).alias("active")
        )

    period = F.col(period_col)
    lower = F.col("_from")
    upper = F.col("_through")
    spans = F.array(
        make_span(lower, F.least(period, upper), True),
        make_span(F.greatest(period + 1, lower), upper, False),
    )
    exploded = _with_effective_range(states, keys, period_col, start, end).select(
        *states.columns, F.explode(spans).alias("span")
    )
    return exploded.filter(F.col("span.first") <= F.col("span.last"))


def _with_effective_range(
    states: DataFrame,
    keys: Sequence[str],
    period_col: str,
    start: int | None,
    end: int | Column,
) -> DataFrame:
    """Add each state's effective period range, clipped to the bounds, and drop states whose range is empty."""
    effective_end = F.least(next_period(keys, period_col) - 1, F.lit(end))
    range_cols = {
        "_from": F.greatest(period_col, F.lit(start)),
        "_through": effective_end,
    }
    return states.withColumns(range_cols).filter(F.col("_from") <= F.col("_through"))
