"""Validation of primary keys and enumerated labels, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.conditions import any_null, any_of, is_unknown_label
from dimhistory.specs import TableSpec

MAX_ERROR_EXAMPLES = 3


class ConstraintViolation(ValueError):
    """Raised when a write is rejected, leaving the table unchanged. ``problem`` names the violated constraint."""

    def __init__(self, message: str, problem: str | None = None):
        super().__init__(message)
        self.problem = problem


class Constraints:
    """Validator for a table's primary key and label constraints."""

    def __init__(self, table: TableSpec):
        self._table = table
        problem = F.when(F.bool_or(has_invalid_label(table)), "unknown_label")
        self._problem = (
            F.coalesce(problem, _classify_key_violation(table.key))
            if table.key
            else problem
        ).alias("problem")

    def require_valid(self, df: DataFrame) -> None:
        """Raise ``ConstraintViolation`` if any constraint is violated. Reads only the key and label columns."""
        key = self._table.key
        if (
            key
            and self._table.columns.get(key[-1]) == "int"
            and self._faulty_timelines(df).count() == 0
        ):
            return
        violations = (
            df.groupBy(*self._table.key)
            .agg(self._problem)
            .filter("problem IS NOT NULL")
        )
        if examples := violations.orderBy(F.desc("problem")).take(MAX_ERROR_EXAMPLES):
            example_dicts = [example.asDict() for example in examples]
            raise ConstraintViolation(
                f"{self._table.name}: {example_dicts}", examples[0].problem
            )

    def _faulty_timelines(self, df: DataFrame) -> DataFrame:
        """Find invalid groups with an exact bitmap check, for keys whose last column is a period.

        Rows are grouped by entity and 64-period bucket. Each period sets one bit, so a duplicate
        leaves fewer set bits than rows.
        """
        *entity_keys, period = self._table.key
        distinct_periods = F.bit_count(
            F.bit_or(F.call_function("shiftleft", F.expr("1L"), F.col(period)))
        )
        is_invalid = F.bool_or(
            any_null(self._table.key) | has_invalid_label(self._table)
        ) | (F.count("*") > distinct_periods)
        return (
            df.groupBy(*entity_keys, F.shiftright(period, 6))
            .agg(is_invalid.alias("_faulty"))
            .filter("_faulty")
        )


def has_invalid_label(table: TableSpec) -> Column:
    return any_of(
        is_unknown_label(name, labels) for name, labels in table.labels.items()
    )


def find_primary_key_violations(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key value that contains a null or is duplicated; empty for a valid table.

    Each row has ``row_count``, the ``extra_aggs`` columns, and ``problem`` (null_key or repeated_key).
    """
    key_counts = df.groupBy(*key).agg(
        F.count("*").alias("row_count"),
        *extra_aggs,
        _classify_key_violation(key).alias("problem"),
    )
    return key_counts.filter("problem IS NOT NULL")


def find_violations(
    df: DataFrame, key: Sequence[str], checks: Mapping[str, Column]
) -> DataFrame:
    """Return one (``key``, ``problem``) row for each named violation condition that a row matches."""
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    # explode_outer keeps Spark from adding a size filter that would evaluate every condition twice.
    exploded = df.select(*key, failed_checks.alias("problem")).withColumn(
        "problem", F.explode_outer("problem")
    )
    return exploded.filter(F.col("problem").isNotNull())


def _classify_key_violation(key: Sequence[str]) -> Column:
    """Build an aggregate that labels a key group as null_key or repeated_key, or null if it is valid."""
    return F.when(any_null(key), "null_key").when(F.count("*") > 1, "repeated_key")
