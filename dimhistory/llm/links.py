"""Compute link counts and connected components from overlapping candidate groups without enumerating pairs.

Exact duplicates are removed first, so only one *original* of each is compared. A group that is too large
for one task is split into blocks, and each pair of blocks forms a *tile*. A tile compares its rows with
a matrix product and returns one row per linked original: its link count and the minimum id reachable
through those links. Two originals that share several groups are counted only in the lowest-numbered one.

A *core* is a set of originals known to be pairwise linked; it may use a group's id only if it is a subset
of that group. Its links are counted with a sum, and no tile is created for two of its blocks, so even a
very large dense cluster takes linear time.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.folders import materialize
from dimhistory.llm.ragged import unpack_lists, offsets_to_row_indices
from dimhistory.llm.workers import ship_library
from dimhistory.operators.components import contract_to_stars
from dimhistory.operators.skew import lookup_join

MATRIX_CELLS = 2**22
ROUNDING_MARGIN = 1e-9

# Below this fraction of a block, comparing a group is about as cheap as the lookup needed to skip it.
MIN_SKIPPED_LOAD = 1 / 64

# Takes a tile's contents and its left and right slices, and returns a boolean matrix of linked pairs.
Matcher = Callable[[pa.Array, slice, slice], np.ndarray]


class ExactDuplicates(NamedTuple):
    """``members`` maps each ``id`` to a ``fingerprint``; ``originals`` has one row per fingerprint."""

    members: DataFrame
    originals: DataFrame


def fingerprint(content: str) -> Column:
    """Return a 128-bit hash of the column, wide enough to make collisions negligible in any corpus."""
    return F.struct(
        F.xxhash64(content).alias("high"), F.xxhash64(F.lit(1), content).alias("low")
    )


def dedupe_exact(df: DataFrame) -> ExactDuplicates:
    """Deduplicate rows of ``id``, ``fingerprint`` and ``content``, keeping the minimum id and a count of ``copies``.

    Rows with a null id are dropped. If several rows share an id, the one with the highest fingerprint
    is used. Rows with a null fingerprint are never linked.
    """
    by_id = df.filter(F.col("id").isNotNull()).groupBy("id")
    members = materialize(
        by_id.agg(F.max(F.struct("fingerprint", "content")).alias("row")).select(
            "id", "row.*"
        )
    )
    by_fingerprint = members.filter(F.col("fingerprint").isNotNull()).groupBy(
        "fingerprint"
    )
    originals = by_fingerprint.agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("content").alias("content"),
    )
    return ExactDuplicates(members.select("id", "fingerprint"), materialize(originals))


def cluster_duplicates(
    exact_duplicates: ExactDuplicates, candidates: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return ``n_links`` and ``class_id`` (the minimum reachable id) per ``id``; ``kept`` flags that minimum id.

    ``candidates`` are materialized originals with ``id``, ``copies``, the ``content`` to compare, an array of
    ``groups``, a nullable ``core``, and ``load``, the fraction of a block that the row occupies.
    """
    ship_library(candidates.sparkSession)

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(
            tile.sort_by("block").combine_chunks().to_batches()[0], matcher
        )

    tiles = _tiles(candidates).groupBy("group", "low", "high")
    links = tiles.applyInArrow(compare, "id bigint, links bigint, least bigint")
    links = materialize(links.unionByName(_build_core_links(candidates)))
    edges = (
        links.filter(F.col("id") != F.col("least"))
        .select("id", "least")
        .toDF("child", "parent")
    )
    components = contract_to_stars(edges.distinct()).withColumnRenamed("child", "id")

    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    assignments = exact_duplicates.originals.join(link_counts, "id", "left").join(
        components, "id", "left"
    )
    assignments = assignments.select(
        "fingerprint",
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        F.coalesce("parent", "id").alias("class_id"),
    )
    members = lookup_join(
        exact_duplicates.members,
        materialize(assignments.filter(F.col("n_links") > 0)),
        ["fingerprint"],
        "left",
    )
    class_id = F.coalesce("class_id", "id")
    return members.select(
        "id",
        F.zeroifnull("n_links").alias("n_links"),
        class_id.alias("class_id"),
        (F.col("id") == class_id).alias("kept"),
    )


def count_shared_items(
    rows: np.ndarray, items: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Count the items shared by each pair of different rows. Items must be distinct within a row."""
    order = np.argsort(items)
    rows, items = rows[order], items[order]
    equals_previous = np.concatenate([[False], items[1:] == items[:-1], [False]])
    shared_indices = np.flatnonzero(equals_previous[1:] | equals_previous[:-1])
    rows = rows[shared_indices]
    columns = np.cumsum(~equals_previous[shared_indices]) - 1

    counts = np.zeros((left.stop - left.start, right.stop - right.start))
    num_columns = columns.max(initial=-1) + 1
    chunk_width = max(1, MATRIX_CELLS // right.stop)
    for start in range(0, num_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        matrix = np.zeros(
            (right.stop, min(chunk_width, num_columns - start)), np.float32
        )
        matrix[rows[chunk], columns[chunk] - start] = 1
        counts += matrix[left] @ matrix[right].T
    return counts


def _tiles(candidates: DataFrame) -> DataFrame:
    """Assign candidates to tiles, returning one row per candidate and tile.

    Rows in the same ``clique`` need no comparison: they share a core or are compared in an earlier group.
    A group's largest clique is assigned the last blocks (``tight_blocks``), which are not paired with each
    other. A group consisting of a single clique needs no tiles.
    """
    exploded = candidates.withColumn("group", F.explode("groups"))
    exploded = exploded.withColumn(
        "earlier_groups", F.filter("groups", lambda group_id: group_id < F.col("group"))
    )
    exploded = exploded.withColumn(
        "clique", F.coalesce("core", F.array_min("earlier_groups"))
    )
    clique_loads = exploded.groupBy("group", "clique").agg(F.sum("load").alias("load"))
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("load", "clique"))
    )
    group_loads = clique_loads.groupBy("group").agg(
        F.sum("load").alias("load"), largest_clique.alias("tight")
    )
    load = F.col("load")
    largest_clique_load = F.zeroifnull("tight.load")
    layout = group_loads.filter(
        load > F.when(load == largest_clique_load, MIN_SKIPPED_LOAD).otherwise(1)
    ).select(
        "group",
        F.col("tight.clique").alias("tight_clique"),
        F.ceil(largest_clique_load).alias("tight_blocks"),
        F.ceil(load - largest_clique_load).alias("loose_blocks"),
    )

    other_blocks = F.greatest("loose_blocks", F.lit(1))
    clique_blocks = F.zeroifnull("tight_blocks")
    in_clique = F.col("clique") == F.col("tight_clique")
    block = F.when(
        in_clique, other_blocks + F.pmod(F.xxhash64("id"), clique_blocks)
    ).otherwise(F.pmod(F.xxhash64("id"), other_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_clique, other_blocks).otherwise(other_blocks + clique_blocks) - 1,
    )
    assigned = lookup_join(exploded, materialize(layout), ["group"], "left").withColumn(
        "block", block
    )
    assigned = assigned.filter(~F.col("loose_blocks").eqNullSafe(0))
    return assigned.withColumn("partner", F.explode(paired_blocks)).select(
        "group",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        "block",
        "id",
        "copies",
        "core",
        "earlier_groups",
        "content",
    )


def _compare_tile(tile: pa.RecordBatch, matcher: Matcher) -> pa.Table:
    num_rows = len(tile)
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    split_index = int(np.count_nonzero(tile["block"].to_numpy() == low))
    left = slice(0, split_index)
    right = slice(0 if low == high else split_index, num_rows)

    adjacency = matcher(tile["content"], left, right)
    if low == high:
        adjacency = np.triu(adjacency, 1)
    if adjacency.any():
        groups, offsets = unpack_lists(tile["earlier_groups"])
        adjacency &= (
            count_shared_items(offsets_to_row_indices(offsets), groups, left, right)
            == 0
        )
        core_rows = np.flatnonzero(tile["core"].is_valid())
        adjacency &= (
            count_shared_items(
                core_rows, tile["core"].drop_null().to_numpy(), left, right
            )
            == 0
        )

    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(num_rows, np.int64)
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency
    src, dst = np.nonzero(adjacency)
    min_ids = _min_reachable_ids(ids, src, dst + right.start)
    return pa.table(
        {
            "id": ids[link_counts > 0],
            "links": link_counts[link_counts > 0],
            "least": min_ids[link_counts > 0],
        }
    )


def _min_reachable_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(len(ids))
    while (unmerged := roots[src] != roots[dst]).any():
        endpoints = np.stack([src[unmerged], dst[unmerged]])
        np.minimum.at(
            roots, endpoints.ravel(), np.tile(roots[endpoints].min(axis=0), 2)
        )
        roots = roots[roots]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]


def _build_core_links(candidates: DataFrame) -> DataFrame:
    members = candidates.filter(F.col("core").isNotNull()).select(
        "id", "copies", "core"
    )
    core_stats = members.groupBy("core").agg(
        F.sum("copies").alias("size"), F.min("id").alias("least")
    )
    joined = lookup_join(members, materialize(core_stats), ["core"], "inner")
    return joined.select(
        "id", (F.col("size") - F.col("copies")).alias("links"), "least"
    ).filter(F.col("links") > 0)
