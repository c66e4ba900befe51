"""Detect and merge runs of equal values in an entity's timeline (gaps and islands).

Comparisons are exact and null-safe, so A, null, A makes three runs. Each operator needs one
shuffle and one sort, and expects few rows per key; see ``sequences`` for raw feeds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.conditions import any_differs
from dimhistory.operators.periods import running_window, entity_window, unbounded_window


def detect_changes(
    df: DataFrame, keys: Sequence[str], period_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous_period``, ``previous_<name>`` for each tracked column, and ``change_indicator``.

    The previous row may be any number of periods earlier. The indicator is 1 where a tracked value
    differs from the previous row, and 0 otherwise, including on an entity's first row.
    """
    window = entity_window(keys, period_col)
    previous_cols = {
        f"previous_{name}": F.lag(name).over(window) for name in tracked_cols
    }
    with_previous = df.withColumns(
        {"previous_period": F.lag(period_col).over(window), **previous_cols}
    )
    changed = any_differs(
        (F.col(name), F.col(f"previous_{name}")) for name in tracked_cols
    )
    return with_previous.withColumn(
        "change_indicator", (F.col("previous_period").isNotNull() & changed).cast("int")
    )


def assign_streaks(
    df: DataFrame, keys: Sequence[str], period_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Add ``streak_identifier`` (0-based run number) and ``streak_row`` (1-based position in the run)."""
    window = running_window(keys, period_col)
    flagged = detect_changes(df, keys, period_col, tracked_cols).withColumn(
        "_row", F.row_number().over(window)
    )
    streak_start_row = F.max(
        F.when(F.col("change_indicator") == 1, F.col("_row")).otherwise(1)
    ).over(window)
    return flagged.select(
        *df.columns,
        F.sum("change_indicator").over(window).alias("streak_identifier"),
        (F.col("_row") - streak_start_row + 1).alias("streak_row"),
    )


def merge_runs(
    df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    start_col: str,
    end_col: str,
    *,
    bridge_gaps: bool,
    from_last: Sequence[str] = (),
) -> DataFrame:
    """Merge each run of intervals with equal tracked values into one row.

    ``start_col`` and ``end_col`` are inclusive bounds and must not be null. Unless ``bridge_gaps`` is
    set, a gap between intervals also ends a run. A merged row takes ``end_col`` and the ``from_last``
    columns from the run's last row and all others from its first. It also has ``run_no``, the 1-based
    run number, and ``run_rows``, the number of rows merged.

    Only each run's first row is kept; its end values come from lagged columns on the next run's first row.
    This is cheaper than grouping by run number.
    """
    window = entity_window(keys, start_col)
    full_window = unbounded_window(keys, start_col)
    last_row_cols = [end_col, *from_last]

    previous_end = F.lag(end_col).over(window)
    is_boundary = (
        previous_end.isNull()
        if bridge_gaps
        else ~previous_end.eqNullSafe(F.col(start_col).cast("bigint") - 1)
    )
    run_starts = df.withColumns(
        {
            "_opens": is_boundary
            | any_differs(
                (F.col(name), F.lag(name).over(window)) for name in tracked_cols
            ),
            "_row": F.row_number().over(window),
            "_rows": F.count("*").over(full_window),
            **{f"_before_{name}": F.lag(name).over(window) for name in last_row_cols},
            **{
                f"_final_{name}": F.last(name).over(full_window)
                for name in last_row_cols
            },
        }
    ).filter("_opens")

    is_last_run = F.lead(start_col).over(window).isNull()
    end_values = {
        name: F.when(is_last_run, F.col(f"_final_{name}")).otherwise(
            F.lead(f"_before_{name}").over(window)
        )
        for name in last_row_cols
    }
    return run_starts.select(
        *(
            end_values[name].alias(name) if name in end_values else name
            for name in df.columns
        ),
        F.row_number().over(window).cast("bigint").alias("run_no"),
        (
            F.coalesce(F.lead("_row").over(window), F.col("_rows") + 1) - F.col("_row")
        ).alias("run_rows"),
    )
