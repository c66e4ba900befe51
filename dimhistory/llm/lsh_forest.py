"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as one sorted, range-partitioned table.

In each tree a document is a leaf, whose label is a string of MinHash symbols. Two documents of
similarity s share a prefix of d symbols with probability s ** d. Sorted by label, the leaves form a
prefix trie: every node is a contiguous range of rows, and a node of any size can span many tasks.

Each leaf starts from its full label and shortens the prefix until the forest reaches the target recall
for all its neighbours. The more documents a shorter prefix would match, the more links could be missed,
so a leaf in a dense cluster uses a shorter prefix than one with a single neighbour.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.folders import materialize
from dimhistory.llm.ragged import mix64
from dimhistory.llm.workers import ship_library
from dimhistory.operators.skew import lookup_join

LABEL_BITS = 63
CHUNK_ITEMS = 512


@dataclass(frozen=True)
class LshForest:
    """A forest of ``trees`` tries, each ``depth`` symbols deep, for finding pairs with similarity >= ``threshold``.

    ``recall`` is the probability of finding all of a document's neighbours, or any given subset of size
    ``crowd``, even if their similarity is exactly at the threshold.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    depth: int = 7
    crowd: int = 30

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not self._reaches_recall(1, partners=1):
            raise ValueError(
                f"{self.trees} trees cannot reach recall {self.recall} at similarity {self.threshold}"
            )

    @cached_property
    def shortest_prefix(self) -> int:
        """The minimum prefix length that any leaf needs."""
        return next(
            (
                depth
                for depth in range(self.depth, 0, -1)
                if self._reaches_recall(depth, self.crowd)
            ),
            1,
        )

    def labels(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one label per tree for each set of 64-bit hashes, as an integer with the prefix in the high bits."""
        multipliers = (
            mix64(np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        hashes = hashes.astype(np.uint32) | 1
        signatures = np.full(
            (len(offsets) - 1, len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, start, end in zip(
            signatures, offsets[:-1].tolist(), offsets[1:].tolist()
        ):
            for chunk_start in range(start, end, CHUNK_ITEMS):
                permuted = (
                    hashes[chunk_start : min(end, chunk_start + CHUNK_ITEMS), None]
                    * multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        symbols = (
            mix64(signatures.astype(np.uint64)) >> (64 - self._symbol_bits)
        ).astype(np.int64)
        shifts = self._symbol_bits * np.arange(self.depth)
        return (symbols.reshape(-1, self.trees, self.depth) << shifts).sum(axis=2)

    def candidate_groups(self, sketches: DataFrame) -> DataFrame:
        """Return the candidate ``groups`` for each row of ``id`` and ``labels`` that shares a node with another row.

        A node is identified by its minimum id. Near duplicates collide in many trees, but mostly under the
        same node id, so a document is in far fewer groups than there are trees.
        """
        ship_library(sketches.sparkSession)
        leaves = sketches.select(
            "id", F.posexplode("labels").alias("tree", "label")
        ).orderBy("tree", "label", "id")
        nodes = materialize(
            leaves.mapInArrow(
                self._climb, "id bigint, group bigint, tree int, cut_prefix bigint"
            )
        )

        boundary_leaves = nodes.filter(F.col("cut_prefix").isNotNull()).drop("group")
        boundary_groups = boundary_leaves.groupBy("tree", "cut_prefix").agg(
            F.min("id").alias("group"), F.count("*").alias("size")
        )
        merged = lookup_join(
            boundary_leaves,
            materialize(boundary_groups.filter(F.col("size") > 1)),
            ["tree", "cut_prefix"],
            "inner",
        )
        members = (
            nodes.filter(F.col("cut_prefix").isNull())
            .select("id", "group")
            .union(merged.select("id", "group"))
        )
        return members.groupBy("id").agg(
            F.sort_array(F.collect_set("group")).alias("groups")
        )

    def _climb(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each sorted leaf to a node that meets the recall target, and drop singleton nodes.

        The first and last subtrees of a batch may cross a batch boundary. Their leaves use the shortest
        prefix, which is included in the output so that the parts can be merged later.
        """
        for batch in filter(len, batches):
            ids, trees, labels = (
                batch[name].to_numpy() for name in ("id", "tree", "label")
            )
            prefixes = self._prefixes(labels, self.shortest_prefix)
            is_boundary = ((trees == trees[0]) & (prefixes == prefixes[0])) | (
                (trees == trees[-1]) & (prefixes == prefixes[-1])
            )

            node_ids, sizes = _group_by_prefix(ids, trees, labels)
            for depth in range(self.depth, self.shortest_prefix, -1):
                parent_ids, parent_sizes = _group_by_prefix(
                    ids, trees, self._prefixes(labels, depth - 1)
                )
                use_parent = is_boundary | ~self._reaches_recall(
                    depth, np.minimum(parent_sizes - 1, self.crowd)
                )
                node_ids = np.where(use_parent, parent_ids, node_ids)
                sizes = np.where(use_parent, parent_sizes, sizes)

            assignments = {
                "id": ids,
                "group": node_ids,
                "tree": trees,
                "cut_prefix": pa.array(prefixes, mask=~is_boundary),
            }
            yield pa.record_batch(assignments).filter(is_boundary | (sizes > 1))

    def _reaches_recall(
        self, depth: int, partners: int | np.ndarray
    ) -> bool | np.ndarray:
        return partners * (1 - self.threshold**depth) ** self.trees <= 1 - self.recall

    def _prefixes(self, labels: np.ndarray, depth: int) -> np.ndarray:
        return labels >> self._symbol_bits * (self.depth - depth)

    @property
    def _symbol_bits(self) -> int:
        return LABEL_BITS // self.depth


def _group_by_prefix(
    ids: np.ndarray, trees: np.ndarray, prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum id and the size of each sorted leaf's prefix group."""
    starts = np.flatnonzero(np.diff(trees, prepend=-1) | np.diff(prefixes, prepend=-1))
    sizes = np.diff(starts, append=len(ids))
    return np.repeat(np.minimum.reduceat(ids, starts), sizes), np.repeat(sizes, sizes)
