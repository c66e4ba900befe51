"""Column expressions and DataFrame helpers shared by several operators."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from dimhistory.folders import materialize, unique_name
from dimhistory.operators.skew import broadcast_if_small

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_CLASSES = 1_000


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as the replacement character."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once even if ``func`` uses it for every array element."""
    return F.transform(F.array(expr), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col = unique_name()
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: struct_df[temp_col][field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def enrich_with_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join ``lookup_df`` and add its non-key columns, which are null for unmatched rows.

    ``join_keys`` maps each lookup key column to an expression on ``df``. The lookup is materialized and its
    size checked first, so the wide rows of ``df`` are shuffled only if it is too large to broadcast.
    """
    lookup_df = materialize(lookup_df)
    aliases = {name: unique_name() for name in lookup_df.columns}
    join_conditions = [expr == F.col(aliases[name]) for name, expr in join_keys.items()]
    joined_df = df.join(
        broadcast_if_small(lookup_df).withColumnsRenamed(aliases),
        join_conditions,
        "left",
    )
    return joined_df.withColumns(
        {name: F.col(aliases[name]) for name in aliases if name not in join_keys}
    ).drop(*aliases.values())


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def sample_at_most(df: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows, selected and ordered by a hash of the unique key ``key_col``."""
    return (
        df.filter(_uniform_hash(key_col) < _sampling_fraction(limit, df.count()))
        .orderBy(_uniform_hash(key_col))
        .limit(limit)
    )


def stratified_sample(df: DataFrame, label_col: str, rows_per_class: int) -> DataFrame:
    """Sample by hash at most ``rows_per_class`` distinct rows per non-null label, with row numbers in ``pick``."""
    class_counts = collect_at_most(
        df.groupBy(label_col).count().dropna(), MAX_CLASSES, f"values of {label_col}"
    )
    fractions = F.create_map(
        *(
            F.lit(value)
            for label, count in class_counts
            for value in (label, _sampling_fraction(rows_per_class, count))
        )
    )
    row_hash = _uniform_hash(*df.columns)
    sampled_df = df.filter(
        row_hash < fractions[F.col(label_col)] if class_counts else F.lit(False)
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy(label_col).orderBy(row_hash))
    return sampled_df.withColumn("pick", row_number).filter(
        F.col("pick") <= rows_per_class
    )


def _uniform_hash(*columns: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def _sampling_fraction(target_rows: int, total_rows: int) -> float:
    """Return a fraction that slightly oversamples ``target_rows``.

    Filtering by it before any shuffle means that sampling a large table costs only a scan.
    """
    return (target_rows + 6 * math.sqrt(target_rows) + 10) / max(total_rows, 1)
