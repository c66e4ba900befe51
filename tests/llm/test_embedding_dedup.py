import math

import numpy as np
import pytest

from dimhistory.llm import links
from dimhistory.llm.embedding_dedup import dedupe_embeddings, fit_quantizer
from tests.llm.support import brute_force_connected_components
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def vectors(spark, matrix):
    return create_df(spark, SCHEMA, enumerate(matrix.tolist())).repartition(3)


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def rotate_to_similarity(points, cosine, rng):
    noise = rng.standard_normal(points.shape)
    orthogonal = l2_normalize(
        noise - points * (noise * points).sum(axis=1, keepdims=True)
    )
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal


def test_clusters_duplicates_and_chains_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(1)
    points = l2_normalize(rng.standard_normal((200, 32)))
    dense, diffuse = (
        rotate_to_similarity(np.tile(points[0], (70, 1)), cosine, rng)
        for cosine in (0.99, 0.94)
    )
    chain = np.zeros((9, 32))
    chain[:, 0], chain[:, 1] = np.cos(0.3 * np.arange(9)), np.sin(0.3 * np.arange(9))
    matrix = rng.permutation(
        np.vstack(
            [
                points,
                dense,
                diffuse,
                chain,
                np.tile(diffuse[0], (40, 1)),
                3 * points[5:9],
            ]
        )
    )
    expected = brute_force_connected_components(
        dict(enumerate(l2_normalize(matrix))), lambda left, right: left @ right >= 0.9
    )
    assert (
        collect_sorted_tuples(dedupe_embeddings(vectors(spark, matrix), block_rows=32))
        == expected
    )


@pytest.mark.parametrize(
    "sample_rows", [50_000, 500], ids=["one codebook", "two codebooks"]
)
def test_high_recall_at_threshold_and_no_matches_below(spark, sample_rows):
    rng = np.random.default_rng(2)
    points = l2_normalize(rng.standard_normal((3000, 64)))
    matrix = np.vstack(
        [
            points,
            rotate_to_similarity(points[:2000], 0.900001, rng),
            rotate_to_similarity(points[2000:], 0.899999, rng),
        ]
    )
    result = dedupe_embeddings(vectors(spark, matrix), sample_rows=sample_rows)
    link_counts = [
        count for _, count in collect_sorted_tuples(result, "vec_id", "n_links")
    ]
    assert np.mean(link_counts[:2000]) > 0.97
    assert not any(link_counts[2000:3000])


def test_quantizer_cells_can_exceed_sample_size_and_split_clustered_data(spark):
    points = np.random.default_rng(4).standard_normal((4000, 64))
    isotropic_df, clustered_df = (
        vectors(spark, matrix).toDF("fingerprint", "content")
        for matrix in (points, points + points[0])
    )
    assert (
        fit_quantizer(isotropic_df, 0.9, 0.99, sample_rows=1000, block_rows=4).count
        > 1000
    )
    assert (
        fit_quantizer(clustered_df, 0.9, 0.99, sample_rows=4000, block_rows=1024).count
        > 100
    )


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    cluster = rotate_to_similarity(
        np.tile(l2_normalize(rng.standard_normal(16)), (600, 1)), 0.999, rng
    )
    original_tiles, captured = links._tiles, []
    monkeypatch.setattr(
        links, "_tiles", lambda df: captured.append(original_tiles(df)) or captured[0]
    )
    result = dedupe_embeddings(vectors(spark, cluster), block_rows=10)
    assert collect_sorted_tuples(
        result.select("n_links", "component_id").distinct()
    ) == [(599, 0)]
    assert captured[0].count() <= 600


def test_handles_edge_case_vectors_and_dirty_rows(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    rows = [
        *enumerate(invalid + invalid),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-300, 0.0]),
    ]
    rows += [
        (23, [1.0, 0.0, 0.0]),
        (24, [2.0, 0.0, 0.1]),
        (25, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    dirty_df = create_df(spark, SCHEMA, rows).selectExpr(
        "*", "'x' AS id", "'x' AS content", "'x' AS n_links"
    )
    assert collect_sorted_tuples(dedupe_embeddings(dirty_df)) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 1, 23, True),
        (24, 1, 23, False),
        (25, 0, 25, True),
    ]


@pytest.mark.parametrize("rows", [[], [(7, [0.5]), (8, [0.0, 1.0])]])
def test_handles_empty_and_small_tables(spark, rows):
    assert collect_sorted_tuples(dedupe_embeddings(create_df(spark, SCHEMA, rows))) == [
        (vec_id, 0, vec_id, True) for vec_id, _ in rows
    ]
