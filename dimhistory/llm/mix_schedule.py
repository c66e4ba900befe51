"""Assign source blocks to the slots of each output shard.

Every random generator is seeded with its position in the schedule, so tasks compute their parts
independently and task retries are deterministic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dimhistory.llm.ragged import mix64, lengths_to_offsets, offsets_to_row_indices
from dimhistory.llm.workers import ship_library

SCHEMA = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, tokens bigint"
MAX_RANGES = 1_024
FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class MixSchedule:
    """Schedule that samples ``wanted[i]`` tokens, including repeats, from the ``sizes[i]`` tokens of source ``i``.

    A source is read in *epochs*. Each epoch reads the full blocks in a new pseudorandom order, followed
    by the partial block. The last block sampled is truncated to the remaining token budget.
    """

    sizes: np.ndarray
    wanted: np.ndarray
    block_tokens: int
    shard_blocks: int
    seed: int

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return one row per slot. The driver allocates quotas to shard ranges, and tasks allocate within each range."""
        ship_library(spark)
        quotas = self._quotas()
        shards_per_range = max(
            1, _ceil_div(quotas.sum(), self.shard_blocks * MAX_RANGES)
        )
        ranges = list(
            allocate_quotas(
                quotas,
                shards_per_range * self.shard_blocks,
                np.random.default_rng([self.seed, 0]),
            )
        )

        def generate_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for range_id in (
                range_id for batch in batches for range_id in batch["id"].to_pylist()
            ):
                range_offsets, range_quotas = ranges[range_id]
                rng = np.random.default_rng([self.seed, range_id + 1])
                allocations = allocate_quotas(range_quotas, self.shard_blocks, rng)
                for shard, (offsets, counts) in enumerate(
                    allocations, range_id * shards_per_range
                ):
                    yield self._shard(shard, range_offsets + offsets, counts, rng)

        num_partitions = min(len(ranges), spark.sparkContext.defaultParallelism) or 1
        return spark.range(len(ranges), numPartitions=num_partitions).mapInArrow(
            generate_slots, SCHEMA
        )

    def _quotas(self) -> np.ndarray:
        """Return the number of blocks to sample from each source."""
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * _ceil_div(self.sizes, self.block_tokens) + _ceil_div(
            remainder, self.block_tokens
        )

    def _shard(
        self,
        shard: int,
        offsets: np.ndarray,
        counts: np.ndarray,
        rng: np.random.Generator,
    ) -> pa.RecordBatch:
        starts = lengths_to_offsets(counts)
        source = offsets_to_row_indices(starts)
        sizes = self.sizes[source]
        sample_index = offsets[source] + np.arange(len(source)) - starts[source]
        epoch, position = np.divmod(sample_index, _ceil_div(sizes, self.block_tokens))

        block = position.copy()
        is_full = position < sizes // self.block_tokens
        keys = mix64(
            mix64(source.astype(np.uint64) << 32 | epoch.astype(np.uint64))
            + np.uint64(self.seed)
        )
        block[is_full] = permute(
            position[is_full], sizes[is_full] // self.block_tokens, keys[is_full]
        )

        remaining_tokens = (
            self.wanted[source] - epoch * sizes - position * self.block_tokens
        )
        tokens = np.minimum(
            np.minimum(sizes - block * self.block_tokens, remaining_tokens),
            self.block_tokens,
        )
        slots = {
            "shard": np.full(len(source), shard),
            "slot": rng.permutation(len(source)),
        }
        return pa.record_batch(
            slots
            | {"source_no": source, "epoch": epoch, "block": block, "tokens": tokens}
        )


def allocate_quotas(
    quotas: np.ndarray, chunk_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the quotas into fixed-size chunks, yielding each chunk's per-source offsets and counts.

    Each chunk is a multinomial sample weighted by the remaining quotas. Any count above a source's remaining
    quota is resampled, so the chunks sum to the quotas exactly.
    """
    remaining = quotas.copy()
    while remaining.any():
        offsets = quotas - remaining
        counts = np.zeros_like(remaining)
        target_size = min(chunk_size, remaining.sum())
        while shortfall := target_size - counts.sum():
            sampled = np.minimum(
                rng.multinomial(shortfall, remaining / remaining.sum()), remaining
            )
            counts = counts + sampled
            remaining = remaining - sampled
        yield offsets, counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materializing the permutation.

    Uses a Feistel network over the next power of four, reapplied until the result is in range (cycle walking).
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_no in range(FEISTEL_ROUNDS):
            left, right = right, left ^ mix64(mix64(key + round_no) ^ right) & mask
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _ceil_div(values, divisor):
    return -(-values // divisor)
