"""Skew-aware row numbering and run detection for ordered groups of any size.

A window function processes each group in a single task, so only non-skewed keys use a per-key window.
Rows with hot keys are range-partitioned in sort order. Each partition is processed independently, and one
summary row per key and partition is enough to combine the results exactly. The summaries are safe to
broadcast: there are at most four hot keys and one range partition per shuffle partition.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.folders import checkpoint
from dimhistory.operators.periods import running_window, entity_window
from dimhistory.operators.runs import merge_runs
from dimhistory.operators.skew import HotKeys

# Number of low bits in which monotonically_increasing_id stores a row's offset within its partition.
ROW_OFFSET_BITS = 33


def add_global_row_number(
    df: DataFrame, order_cols: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Sort the table globally and add a 1-based row number. The result preserves the sort order."""
    partitioned = _range_partition(df, order_cols)
    row_counts = dict(partitioned.groupBy("_piece").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=0,
    )
    offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        F.col("_piece")
    ]
    return partitioned.select(
        (offset + F.col("_place") + 1).alias(output_col), *df.columns
    )


def add_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Add a 1-based row number within each key, ordered by ``order_cols``."""
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy(*order_cols))
        .cast("bigint")
    )
    if hot_keys is None:
        return df.withColumn(output_col, row_number)

    partitioned = _range_partition(df.filter(hot_keys.is_hot), [*keys, *order_cols])
    summaries = partitioned.groupBy(*keys, "_piece").agg(
        F.count("*").alias("_size"), F.max("_place").alias("_last")
    )
    offsets = summaries.select(
        *keys,
        "_piece",
        (F.sum("_size").over(running_window(keys, "_piece")) - F.col("_last")).alias(
            "_shift"
        ),
    )
    numbered = partitioned.join(F.broadcast(offsets), [*keys, "_piece"]).select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )
    return (
        df.filter(~hot_keys.is_hot)
        .withColumn(output_col, row_number)
        .unionByName(numbered)
    )


def summarize_runs(
    records: DataFrame,
    keys: Sequence[str],
    order_col: str,
    tracked_cols: Sequence[str],
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Return one row per run of equal tracked values within a key. ``order_col`` must be unique within a key.

    Each row has the columns of the run's first record, ``first_<order_col>``, ``last_<order_col>``,
    the 1-based run number ``run_no`` and the run length ``run_rows``.
    """
    first_col = f"first_{order_col}"
    last_col = f"last_{order_col}"
    intervals = records.withColumnRenamed(order_col, first_col).withColumn(
        last_col, F.col(first_col)
    )

    def merge_runs_by(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return merge_runs(
            df, group_cols, tracked_cols, first_col, last_col, bridge_gaps=True
        )

    if hot_keys is None:
        return merge_runs_by(intervals, keys)

    partitioned = _range_partition(
        intervals.filter(hot_keys.is_hot), [*keys, first_col]
    ).drop("_place")
    partial_runs = merge_runs_by(partitioned, [*keys, "_piece"])
    offsets = F.broadcast(_compute_run_offsets(partial_runs, keys, tracked_cols))
    renumbered = partial_runs.join(offsets, [*keys, "_piece"]).withColumn(
        "run_no", F.col("run_no") + F.col("_shift")
    )
    hot_key_runs = renumbered.groupBy(*keys, "run_no").agg(
        *(
            F.min_by(name, first_col).alias(name)
            for name in intervals.columns
            if name not in (*keys, last_col)
        ),
        F.max(last_col).alias(last_col),
        F.sum("run_rows").alias("run_rows"),
    )
    return merge_runs_by(intervals.filter(~hot_keys.is_hot), keys).unionByName(
        hot_key_runs
    )


def _range_partition(df: DataFrame, order_cols: Sequence[str | Column]) -> DataFrame:
    """Range-partition ``df``, adding each row's partition ID (``_piece``) and 0-based offset in it (``_place``).

    Spark picks the range bounds by sampling, so the result is checkpointed: every consumer and every
    retried task must see the same partitions.
    """
    offset = F.monotonically_increasing_id().bitwiseAND(2**ROW_OFFSET_BITS - 1)
    return checkpoint(
        df.orderBy(*order_cols).withColumns(
            {"_piece": F.spark_partition_id(), "_place": offset}
        )
    )


def _compute_run_offsets(
    partial_runs: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Compute the run number offset per key and partition, accounting for runs that span partitions."""
    tracked_values = F.struct(*tracked_cols)
    summaries = partial_runs.groupBy(*keys, "_piece").agg(
        F.max("run_no").alias("_runs"),
        F.min_by(tracked_values, "run_no").alias("_opening"),
        F.max_by(tracked_values, "run_no").alias("_closing"),
    )
    continues_previous_run = F.col("_opening").eqNullSafe(
        F.lag("_closing").over(entity_window(keys, "_piece"))
    )
    new_run_counts = summaries.withColumn(
        "_started", F.col("_runs") - continues_previous_run.cast("int")
    )
    return new_run_counts.select(
        *keys,
        "_piece",
        (F.sum("_started").over(running_window(keys, "_piece")) - F.col("_runs")).alias(
            "_shift"
        ),
    )
