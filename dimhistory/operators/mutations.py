"""Updates and upserts, implemented as transformations that return the updated table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.conditions import any_null


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Set columns where the condition is true; rows where it is false or null keep their values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def upsert(
    target: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    *,
    outcome: str | None = None,
) -> DataFrame:
    """Insert ``delta`` rows with new keys, and update only ``update_cols`` for matching keys.

    ``outcome`` names an optional column set to inserted, updated or kept. A null or duplicate key in
    the delta fails the job. That check reuses the shuffle that the join already requires.
    """
    value_cols = [name for name in target.columns if name not in keys]
    existing = target.withColumn("_stored", F.lit(True)).alias("stored")
    merged = existing.join(
        _assert_unique_keys(delta, keys, value_cols).alias("delta"),
        list(keys),
        "full_outer",
    )
    is_new = F.col("_stored").isNull()
    in_delta = F.col("_rows").isNotNull()

    def merge_column(name: str) -> Column:
        if name in keys:
            return F.col(name)
        use_delta = in_delta if name in update_cols else is_new
        return (
            F.when(use_delta, F.col(f"delta.{name}"))
            .otherwise(F.col(f"stored.{name}"))
            .alias(name)
        )

    columns = [merge_column(name) for name in target.columns]
    if outcome:
        columns.append(
            F.when(is_new, "inserted")
            .when(in_delta, "updated")
            .otherwise("kept")
            .alias(outcome)
        )
    return merged.select(*columns)


def _assert_unique_keys(
    delta: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    grouped = delta.groupBy(*keys).agg(
        F.count("*").alias("_rows"), *(F.first(name).alias(name) for name in value_cols)
    )
    error_message = F.concat(
        F.lit("null or repeated key in the delta: "), F.struct(*keys).cast("string")
    )
    return grouped.filter(
        F.assert_true((F.col("_rows") == 1) & ~any_null(keys), error_message).isNull()
    )
