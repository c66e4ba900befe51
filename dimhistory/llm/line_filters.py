"""Sharded cuckoo filters of line keys, stored as a table with one row per shard.

A key is a 128-bit hash in two columns. ``key_high`` selects the shard and ``key_low`` is inserted into its filter.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.folders import materialize
from dimhistory.llm.cuckoo import CuckooFilter, FilterFullError
from dimhistory.llm.workers import ship_library
from dimhistory.operators.skew import broadcast_if_small, fits_broadcast

SCHEMA = "shard bigint, content binary"
MIN_SHARDS = 16
KEYS_PER_SHARD = 500_000
PROBES_PER_TASK = 500_000


@dataclass(frozen=True)
class ShardedFilter:
    """A sharded cuckoo filter. ``table`` has a row for every shard that has ever contained a key."""

    shards: int
    table: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> Self:
        """Build filters from ``keys``, which must be distinct and materialized."""
        shards = _compute_shard_count(keys)
        return cls(shards, materialize(_build_shard_filters(_with_shard(keys, shards))))

    def updated(self, changes: DataFrame, keys: DataFrame) -> Self:
        """Insert the keys of ``changes`` whose ``is_held`` is true, and delete the others.

        ``keys`` is the exact key set after the update. It is used to rebuild shards that overflow.
        """
        if _compute_shard_count(keys) > self.shards:
            return self.of(keys)
        ship_library(keys.sparkSession)
        cogrouped = self.table.groupBy("shard").cogroup(
            _with_shard(changes, self.shards).groupBy("shard")
        )
        updated_filters = materialize(
            cogrouped.applyInArrow(_update_shard_filter, SCHEMA)
        )
        updated_shards = broadcast_if_small(updated_filters.select("shard"))
        keys_to_rebuild = _with_shard(keys, self.shards).join(
            updated_shards, "shard", "left_anti"
        )
        return type(self)(
            self.shards,
            updated_filters.union(materialize(_build_shard_filters(keys_to_rebuild))),
        )

    def sift(self, df: DataFrame) -> DataFrame:
        """Return rows of materialized ``df`` whose key may be present. Avoids a shuffle if the filters can be broadcast."""
        ship_library(df.sparkSession)
        sharded = _with_shard(df, self.shards)
        candidates = (
            self._sift_in_place(sharded)
            if fits_broadcast(self.table)
            else self._sift_by_shard(sharded)
        )
        return candidates.select(*df.columns)

    def _sift_in_place(self, df: DataFrame) -> DataFrame:
        broadcast_filters = df.sparkSession.sparkContext.broadcast(
            dict(self.table.collect())
        )

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filters = {
                shard: CuckooFilter(content)
                for shard, content in broadcast_filters.value.items()
            }
            for batch in batches:
                shard_ids = batch["shard"].to_numpy()
                keys = batch["key_low"].to_numpy()
                mask = np.zeros(len(batch), bool)
                for shard, shard_filter in filters.items():
                    mask[shard_ids == shard] = shard_filter.contains(
                        keys[shard_ids == shard]
                    )
                yield batch.filter(mask)

        return df.mapInArrow(filter_batches, df.schema)

    def _sift_by_shard(self, df: DataFrame) -> DataFrame:
        """Probe by shard, salting rows and replicating each filter per salt to handle skew from very common lines."""
        task_counts = df.groupBy("shard").agg(
            F.ceil(F.count("*") / PROBES_PER_TASK).alias("tasks")
        )
        task_counts = broadcast_if_small(materialize(task_counts))
        probes = df.join(task_counts, "shard").withColumn(
            "salt", F.pmod(F.xxhash64(*df.columns), F.col("tasks"))
        )
        salts = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("salt")
        filters = self.table.join(task_counts, "shard").select(
            "shard", salts, "content"
        )

        def filter_group(probe_rows: pa.Table, filter_rows: pa.Table) -> pa.Table:
            if not len(filter_rows):
                return probe_rows[:0]
            return probe_rows.filter(
                CuckooFilter(filter_rows["content"][0].as_py()).contains(
                    probe_rows["key_low"].to_numpy()
                )
            )

        cogrouped = probes.groupBy("shard", "salt").cogroup(
            filters.groupBy("shard", "salt")
        )
        return cogrouped.applyInArrow(filter_group, probes.schema)


def _compute_shard_count(keys: DataFrame) -> int:
    return max(MIN_SHARDS, 1 << (keys.count() // KEYS_PER_SHARD).bit_length())


def _with_shard(df: DataFrame, shards: int) -> DataFrame:
    return df.withColumn("shard", F.pmod("key_high", F.lit(shards)))


def _build_shard_filters(keys: DataFrame) -> DataFrame:
    def build_filter(shard_keys: pa.Table) -> pa.Table:
        shard_filter = CuckooFilter.of(shard_keys["key_low"].to_numpy())
        return pa.table(
            {"shard": shard_keys["shard"][:1], "content": [shard_filter.to_bytes()]}
        )

    ship_library(keys.sparkSession)
    return (
        keys.select("shard", "key_low")
        .groupBy("shard")
        .applyInArrow(build_filter, SCHEMA)
    )


def _update_shard_filter(stored: pa.Table, changes: pa.Table) -> pa.Table:
    """Apply ``changes`` to a shard's filter. Return an empty table if the filter is missing or overflows."""
    if not len(stored):
        return stored
    shard_filter = CuckooFilter(stored["content"][0].as_py())
    shard_filter.delete(changes.filter(~pc.field("is_held"))["key_low"].to_numpy())
    try:
        shard_filter.insert(changes.filter(pc.field("is_held"))["key_low"].to_numpy())
    except FilterFullError:
        return stored[:0]
    return pa.table({"shard": stored["shard"], "content": [shard_filter.to_bytes()]})
