"""Hot key detection and skew-aware joins."""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_HOT_ROWS_SETTING = "spark.dimhistory.minHotRows"
BROADCAST_BYTES_SETTING = "spark.dimhistory.maxBroadcastBytes"
TASK_ROWS_SETTING = "spark.dimhistory.rowsPerTask"
DEFAULTS = {
    MIN_HOT_ROWS_SETTING: 50_000,
    BROADCAST_BYTES_SETTING: 16 * 2**20,
    TASK_ROWS_SETTING: 500_000,
}

SLOTS_PER_TASK = 32
HOT_SHARE_OF_TASK = 1 / 4
FIELD_BYTES = 8


class HotKeys(NamedTuple):
    """Expressions over the key columns: whether a key is hot, and its salt count (1 if it is not hot)."""

    is_hot: Column
    salts: Column


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Find keys whose row count exceeds both a quarter of an average shuffle partition and the configured minimum.

    Rows are first counted by hash bucket, which scans the key columns with minimal shuffle. Only
    oversized buckets are then counted by key. Both results are bounded by the number of shuffle
    partitions, regardless of data size. Returns None if there are no hot keys.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    bucket = F.pmod(key_hash, num_partitions * SLOTS_PER_TASK)
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    rows_per_partition = sum(bucket_counts.values()) / num_partitions
    threshold = max(rows_per_partition * HOT_SHARE_OF_TASK, get_min_hot_rows(df))
    hot_buckets = [
        bucket_id
        for bucket_id, row_count in bucket_counts.items()
        if row_count > threshold
    ]
    if not hot_buckets:
        return None

    key_counts = dict(
        df.filter(bucket.isin(hot_buckets))
        .groupBy(key_hash)
        .count()
        .filter(F.col("count") > threshold)
        .collect()
    )
    if not key_counts:
        return None
    return HotKeys(
        key_hash.isin(*key_counts),
        _salt_counts(key_hash, key_counts, rows_per_partition / SLOTS_PER_TASK),
    )


def get_min_hot_rows(df: DataFrame) -> int:
    """Return the configured row count at or below which a key is never treated as hot."""
    return _get_int_setting(df, MIN_HOT_ROWS_SETTING)


def repartition_by_key(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``row_count``. Assumes no hot keys.

    Spark would size partitions by compressed bytes, a poor estimate of the memory needed to sort repetitive
    rows. Aggregations and windows on these keys need no further shuffle.
    """
    spark = df.sparkSession
    min_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(
        max(
            min_partitions,
            math.ceil(row_count / _get_int_setting(df, TASK_ROWS_SETTING)),
        ),
        *keys,
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None,
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` and ``condition``, salting ``hot_keys`` to distribute their rows across tasks.

    ``lookup`` should have few rows per key; its hot key rows are replicated once per salt. ``how`` is inner,
    left, left_semi or left_anti. The salt is a hash of the row's content, so it is deterministic across
    task retries. Duplicate rows get the same salt, so deduplicate ``df`` first.
    """
    join_keys = list(keys)
    if hot_keys is not None:
        df = df.withColumn(
            "_salt", F.pmod(F.xxhash64(*df.columns), hot_keys.salts).cast("int")
        )
        lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), hot_keys.salts - 1))
        )
        join_keys.append("_salt")
    lookup_aliases = {name: f"_lookup_{name}" for name in join_keys}
    predicates = [F.col(name) == F.col(alias) for name, alias in lookup_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return df.join(lookup.withColumnsRenamed(lookup_aliases), predicates, how).drop(
        "_salt", *lookup_aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a materialized, usually small lookup table: broadcast it if it fits, otherwise use a salted join."""
    if fits_broadcast(lookup):
        return salted_join(df, F.broadcast(lookup), keys, None, how)
    return salted_join(df, lookup, keys, find_hot_keys(df, keys), how)


def bloom_filter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], *, invert: bool = False
) -> DataFrame:
    """Return all rows whose key is in ``lookup``, plus a few false positives, without shuffling ``df``.

    The Bloom filter is a table of 64-bit words, with each key setting three bits in one word. Its size
    is capped at the broadcast limit, so additional keys only raise the false positive rate.
    Rows with the same key are kept or dropped together, and ``invert`` returns the exact complement.
    """
    num_words = max(
        1, _get_int_setting(df, BROADCAST_BYTES_SETTING) // (2 * FIELD_BYTES)
    )
    word_index = F.pmod(F.xxhash64(*keys), num_words)
    bitmask = F.expr("0L")
    for shift in (0, 6, 12):
        bitmask = bitmask.bitwiseOR(
            F.call_function(
                "shiftleft", F.expr("1L"), F.shiftright(F.hash(*keys), shift)
            )
        )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = [
        word_index == F.col("_word"),
        bitmask.bitwiseAND(F.col("_bits")) == bitmask,
    ]
    return df.join(
        F.broadcast(bloom_filter), might_contain, "left_anti" if invert else "left_semi"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits the limit. For joins without hot keys."""
    return F.broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, sized by casting its values to strings, fits the broadcast limit. Triggers a Spark job."""
    col_sizes = [
        F.sum(F.zeroifnull(F.octet_length(F.col(name).cast("string"))) + FIELD_BYTES)
        for name in df.columns
    ]
    return sum(size or 0 for size in df.agg(*col_sizes).first()) <= _get_int_setting(
        df, BROADCAST_BYTES_SETTING
    )


def _salt_counts(
    key_hash: Column, key_counts: dict[int, int], rows_per_salt: float
) -> Column:
    """Return a salt count proportional to each key's row count. Powers of two keep the expression short."""
    hashes_by_salt_count = defaultdict(list)
    for hash_value, row_count in key_counts.items():
        hashes_by_salt_count[
            2 ** math.ceil(math.log2(row_count / rows_per_salt))
        ].append(hash_value)
    salt_count_expr = F.lit(1)
    for salt_count, hash_values in hashes_by_salt_count.items():
        salt_count_expr = F.when(key_hash.isin(hash_values), salt_count).otherwise(
            salt_count_expr
        )
    return salt_count_expr


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(DEFAULTS[name])))
