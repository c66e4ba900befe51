"""Near-duplicate detection for embeddings, using spherical k-means cells to generate candidates.

The number of cells scales with the table so that each cell holds about one block. If that requires more
centroids than the sample can train, the dimensions are split across several k-means codebooks and a cell
is a combination of one centroid from each, as in an inverted multi-index (Babenko and Lempitsky, 2012).

Similar vectors can fall on opposite sides of a cell boundary, so each vector is assigned to several of its
nearest cells (multi-probe). The probe count is calibrated during fitting so that sampled vectors share a
cell with a synthetic neighbour exactly at the threshold. Within a cell, cosine similarities are computed
blockwise in double precision; ``links`` distributes the blocks of an oversized cell across tasks.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.folders import materialize
from dimhistory.llm.frames import sample_at_most
from dimhistory.llm.links import (
    MATRIX_CELLS,
    ROUNDING_MARGIN,
    dedupe_exact,
    fingerprint,
    cluster_duplicates,
)
from dimhistory.llm.ragged import to_list_array, unpack_lists, offsets_to_row_indices
from dimhistory.llm.workers import with_arrow_columns

SAMPLE_ROWS_PER_CENTROID = 24
KMEANS_ITERATIONS = 8
CALIBRATION_PAIRS = 2_000
CELL_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class CoarseQuantizer:
    """Assigns each vector to its ``probes`` nearest cells.

    A cell combines one unit centroid from each of the ``codebooks``. ``hubs`` are full-dimensional
    centroids used to detect dense clusters of near-duplicates.
    """

    codebooks: list[np.ndarray]
    hubs: np.ndarray
    probes: int
    threshold: float

    @property
    def count(self) -> int:
        return math.prod(map(len, self.codebooks))

    def assign(self, vectors: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each vector's cell ids, and its core id if it is within half the threshold angle of a hub.

        By the triangle inequality, all vectors in the same core are near-duplicates of each other.
        """
        dim = self.hubs.shape[1]
        matrix, lengths = _to_scaled_matrix(vectors, dim)
        cell_ids, (nearest_hub, cosine) = self.nearest(
            _l2_normalize(matrix)
        ), _find_nearest_centroids(_l2_normalize(matrix), self.hubs)
        is_core = (lengths == dim) & (
            cosine > math.sqrt((1 + self.threshold) / 2) + ROUNDING_MARGIN
        )
        return to_list_array(
            cell_ids.ravel(), np.arange(len(cell_ids) + 1) * self.probes
        ), pa.array(-1 - nearest_hub, mask=~is_core)

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return each point's top ``probes`` cells by summed cosine similarity to the cell's centroids."""
        results = []
        for batch in _split_into_batches(
            points, max(self.probes**2, *map(len, self.codebooks))
        ):
            cell_ids = np.zeros((len(batch), 1), np.int64)
            scores = np.zeros((len(batch), 1))
            for centroids in self.codebooks:
                codes, cosines = _top_k(batch @ centroids.T, self.probes)
                top_indices, scores = _top_k(
                    (scores[:, :, None] + cosines[:, None]).reshape(len(batch), -1),
                    self.probes,
                )
                candidate_ids = (
                    cell_ids[:, :, None] * len(centroids) + codes[:, None]
                ).reshape(len(batch), -1)
                cell_ids = np.take_along_axis(candidate_ids, top_indices, axis=1)
            results.append(cell_ids)
        return np.concatenate(results)


def dedupe_embeddings(
    embeddings_df: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_rows: int = 50_000,
    block_rows: int = 1_024,
) -> DataFrame:
    """Cluster rows by linking ``embedding`` pairs with a cosine similarity of at least ``threshold``.

    Returns one row per ``vec_id``: ``n_links`` is the number of vectors linked to it, ``component_id`` is
    the smallest id in its connected component, and ``kept`` flags the row with that id. Pairs below the
    threshold are never linked. A pair exactly at the threshold is found with probability ``recall``, more
    similar pairs with higher probability, and exact duplicates always. The quantizer is fitted on at most
    ``sample_rows`` vectors and then applied to all of them.

    Vectors that are null, empty or all zero, or that contain a null or non-finite value, are never linked,
    nor are vectors of different lengths. Rows with a null id are dropped, rows that share an id are
    deduplicated, and other columns are ignored.
    """
    valid_vector = F.when(_is_valid_vector(F.col("embedding")), F.col("embedding"))
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("bigint").alias("id"), valid_vector.alias("content")
    )
    digest = F.when(F.col("content").isNotNull(), fingerprint("content"))
    deduped = dedupe_exact(vectors_df.withColumn("fingerprint", digest))

    quantizer = fit_quantizer(
        deduped.originals, threshold, recall, sample_rows, block_rows
    )
    assigned_df = with_arrow_columns(
        deduped.originals,
        quantizer.assign,
        [F.col("content")],
        "groups array<bigint>, core bigint",
    )
    candidates_df = materialize(
        assigned_df.drop("fingerprint").withColumn("load", F.lit(1 / block_rows))
    )

    def find_similar_pairs(block: pa.Array, left: slice, right: slice) -> np.ndarray:
        matrix, lengths = _to_scaled_matrix(block)
        norms = np.linalg.norm(matrix, axis=1)
        cosines = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        return (cosines >= threshold) & (lengths[left, None] == lengths[right])

    clusters_df = cluster_duplicates(deduped, candidates_df, find_similar_pairs)
    return clusters_df.withColumnsRenamed({"id": "vec_id", "class_id": "component_id"})


def fit_quantizer(
    distinct_df: DataFrame,
    threshold: float,
    recall: float,
    sample_rows: int,
    block_rows: int,
) -> CoarseQuantizer:
    """Grow the cell count until a cell fits in one block, and return the quantizer with the lowest shuffle cost.

    Each distinct vector is shuffled once per block of each cell it probes. Adding cells reduces the blocks
    per cell but requires more probes.
    """
    n_rows = distinct_df.count()
    points = _sample_points(distinct_df, sample_rows)
    if len(points) < 2:
        return CoarseQuantizer([np.ones((1, 1))], np.zeros((1, 1)), 1, threshold)
    n_holdout = min(CALIBRATION_PAIRS, len(points) // 2)
    holdout = points[:n_holdout]
    points = points[n_holdout:]
    max_centroids = max(2, sample_rows // SAMPLE_ROWS_PER_CENTROID)
    # Near-duplicates share cells regardless of the cell count, so exclude them when estimating cell size.
    is_singleton = (holdout @ holdout.T >= threshold).sum(axis=1) <= 1

    target_cells = 2 * math.sqrt(n_rows)
    quantizers_by_cost = {}
    while True:
        quantizer = _calibrate_probes(
            CoarseQuantizer(
                *_train_codebooks(points, target_cells, max_centroids, threshold**2),
                1,
                threshold,
            ),
            holdout,
            recall,
        )
        cell_sizes = np.unique(
            quantizer.nearest(holdout)[is_singleton], return_counts=True
        )[1]
        blocks_per_cell = (
            cell_sizes
            @ (cell_sizes - 1)
            / quantizer.probes
            / len(holdout) ** 2
            * n_rows
            / block_rows
        )
        quantizers_by_cost[quantizer.probes * max(1, blocks_per_cell)] = quantizer
        if blocks_per_cell <= 1 or target_cells >= n_rows:
            return quantizers_by_cost[min(quantizers_by_cost)]
        target_cells *= CELL_GROWTH_FACTOR


def _sample_points(distinct_df: DataFrame, limit: int) -> np.ndarray:
    """Sample up to ``limit`` vectors, resize them to the most common length and L2-normalize them."""
    vectors = (
        sample_at_most(distinct_df, "fingerprint", limit)
        .select("content")
        .toArrow()["content"]
        .combine_chunks()
    )
    points = _l2_normalize(
        _to_scaled_matrix(
            vectors,
            np.bincount(vectors.value_lengths()).argmax() if len(vectors) else 1,
        )[0]
    )
    return points[points.any(axis=1)]


def _train_codebooks(
    points: np.ndarray, target_cells: float, max_centroids: int, merge_threshold: float
) -> tuple[list[np.ndarray], np.ndarray]:
    """Train the codebooks and hubs.

    Uses the fewest codebooks of at most ``max_centroids`` centroids each that can form ``target_cells`` cells.
    """
    dim = points.shape[1]
    n_subspaces = min(dim, max(1, math.ceil(math.log(target_cells, max_centroids))))
    n_centroids = min(max_centroids, math.ceil(target_cells ** (1 / n_subspaces)))
    hubs = _spherical_kmeans(points, n_centroids, merge_threshold)
    if n_subspaces == 1:
        return [hubs], hubs
    subspaces = (
        points * (np.arange(dim) % n_subspaces == subspace)
        for subspace in range(n_subspaces)
    )
    return [
        _spherical_kmeans(_l2_normalize(subspace), n_centroids, merge_threshold)
        for subspace in subspaces
        if subspace.any()
    ], hubs


def _spherical_kmeans(
    points: np.ndarray, n_clusters: int, merge_threshold: float
) -> np.ndarray:
    """Run spherical k-means and return up to ``n_clusters`` unit centroids.

    Two clusters whose mean pairwise cosine similarity exceeds ``merge_threshold`` are merged, to avoid
    splitting duplicates between them.
    """
    points = points[points.any(axis=1)][: n_clusters * SAMPLE_ROWS_PER_CENTROID]
    means = points[:n_clusters]
    for _ in range(KMEANS_ITERATIONS):
        means = means[~np.tril(means @ means.T > merge_threshold, -1).any(axis=1)]
        labels = np.unique(
            _find_nearest_centroids(points, _l2_normalize(means))[0],
            return_inverse=True,
        )[1]
        sums = np.zeros((labels.max() + 1, points.shape[1]))
        np.add.at(sums, labels, points)
        means = sums / np.bincount(labels)[:, None]
    return _l2_normalize(means)


def _calibrate_probes(
    quantizer: CoarseQuantizer, points: np.ndarray, recall: float
) -> CoarseQuantizer:
    """Increase the probe count until synthetic pairs at the threshold reach the target ``recall``.

    Each point is paired with a copy rotated by the threshold angle, once in a random direction and once
    towards its nearest neighbour, because real near-duplicates follow the data distribution.
    """
    neighbour_directions = points[
        (points @ points.T - 3 * np.eye(len(points))).argmax(axis=1)
    ]
    random_directions = np.random.default_rng(0).standard_normal(points.shape)

    def estimate_recall(directions: np.ndarray) -> float:
        orthogonal = _l2_normalize(
            directions - points * (directions * points).sum(axis=1, keepdims=True)
        )
        rotated = (
            quantizer.threshold * points
            + math.sqrt(1 - quantizer.threshold**2) * orthogonal
        )
        probed_cells = np.sort(
            np.hstack([quantizer.nearest(points), quantizer.nearest(rotated)])
        )
        # Count one extra miss so that a small sample does not overestimate recall.
        return (np.diff(probed_cells) == 0).any(axis=1).sum() / (len(points) + 1)

    target_recall = min(recall, CALIBRATION_PAIRS / (CALIBRATION_PAIRS + 1))
    while (
        quantizer.probes < quantizer.count
        and min(map(estimate_recall, (random_directions, neighbour_directions)))
        < target_recall
    ):
        quantizer = replace(
            quantizer, probes=min(quantizer.count, math.ceil(quantizer.probes * 1.1))
        )
    return quantizer


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the cosine similarity to it."""
    nearest = np.concatenate(
        [
            (batch @ centroids.T).argmax(axis=1)
            for batch in _split_into_batches(points, len(centroids))
        ]
    )
    return nearest, (points * centroids[nearest]).sum(axis=1)


def _top_k(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of the ``k`` largest entries in each row, unsorted."""
    indices = np.argpartition(-matrix, min(k, matrix.shape[1]) - 1)[:, :k]
    return indices, np.take_along_axis(matrix, indices, axis=1)


def _split_into_batches(points: np.ndarray, n_columns: int) -> list[np.ndarray]:
    batch_size = max(1, MATRIX_CELLS // 4 // n_columns)
    return [
        points[start : start + batch_size]
        for start in range(0, len(points), batch_size)
    ]


def _to_scaled_matrix(
    vectors: pa.Array, dim: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as a matrix, zero-padded or truncated to one dimension, and their original lengths.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow when squaring.
    """
    values, offsets = unpack_lists(vectors)
    lengths = np.diff(offsets)
    row_indices = offsets_to_row_indices(offsets)
    matrix = np.zeros((len(lengths), dim or lengths.max()))
    col_indices = np.arange(len(values)) - offsets[row_indices]
    in_bounds = col_indices < matrix.shape[1]
    matrix[row_indices[in_bounds], col_indices[in_bounds]] = values[in_bounds]
    return (
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]),
        lengths,
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)
