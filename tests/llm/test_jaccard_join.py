import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dimhistory.llm import links
from dimhistory.llm.jaccard_join import drop_near_duplicates, jaccard_join, shingles
from dimhistory.llm.lsh_forest import LshForest
from dimhistory.llm.ragged import mix64
from tests.llm.support import (
    WORD_PATTERN,
    brute_force_connected_components,
    create_corpus,
    create_dirty_corpus,
    generate_text,
)
from tests.support import collect_sorted_tuples

RESULT_COLUMNS = ("doc_id", "n_links", "class_id", "kept")


def reference_shingles(text, width=5):
    words = WORD_PATTERN.findall((text or "").lower())
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def brute_force_jaccard_clusters(texts, threshold=0.8):
    shingle_sets = {
        doc_id: set(reference_shingles(text)) for doc_id, text in enumerate(texts)
    }
    return brute_force_connected_components(
        shingle_sets,
        lambda left, right: left and len(left & right) / len(left | right) >= threshold,
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "A", "é", " ", "\n", "\xa0", "long" * 5])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_shingles_and_hashes_map_one_to_one(texts):
    hashes, offsets = shingles(pa.array(texts), 3)
    expected = [reference_shingles(text, 3) for text in texts]
    assert np.diff(offsets).tolist() == [len(row) for row in expected]
    flat_shingles = [shingle for row in expected for shingle in row]
    assert (
        len(set(zip(flat_shingles, hashes)))
        == len(set(flat_shingles))
        == len(set(hashes))
    )


def test_prefix_collision_rate_matches_theoretical_probability():
    forest = LshForest()
    hashes = mix64(np.arange(1, 100_001, dtype=np.uint64)).reshape(1000, 100)
    left, right = (
        forest.labels(subset.ravel(), np.arange(1001) * 90)
        for subset in (hashes[:, :90], hashes[:, 10:])
    )
    for depth in (1, 5, 7):
        collisions = forest._prefixes(left, depth) == forest._prefixes(right, depth)
        assert collisions.mean() == pytest.approx(0.8**depth, abs=0.015)


def test_larger_clusters_group_at_shorter_prefixes_than_pairs():
    def pack_label(*symbols):
        return sum(symbol << 9 * i for i, symbol in enumerate(reversed(symbols)))

    pair_at_depth_6 = [pack_label(1, 0, 0, 0, 0, 0, last) for last in (1, 2)]
    pair_at_depth_5 = [pack_label(2, 0, 0, 0, 0, sixth, 0) for sixth in (1, 2)]
    cluster_at_depth_5 = [pack_label(3, 0, 0, 0, 0, sixth, 0) for sixth in (1, 2, 3)]
    labels = [
        0,
        *pair_at_depth_6,
        *pair_at_depth_5,
        *cluster_at_depth_5,
        pack_label(9, 0, 0, 0, 0, 0, 0),
    ]
    [batch] = LshForest()._climb(
        [pa.record_batch({"id": range(9), "tree": [0] * 9, "label": labels})]
    )
    interior_groups = [
        (row["id"], row["group"])
        for row in batch.to_pylist()
        if row["cut_prefix"] is None
    ]
    assert interior_groups == [(1, 1), (2, 1), (5, 5), (6, 5), (7, 5)]


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.1, trees=4)


def test_clusters_duplicates_chains_and_shared_passages_match_brute_force(
    spark, as_if_large, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = random.Random(1)
    texts = [generate_text(seed, 100) for seed in range(60)]
    texts += (
        [apply_random_edits(texts[0], rng.randint(1, 3), rng) for _ in range(90)]
        + [texts[0]] * 30
        + [texts[1].upper()]
    )
    texts += [
        f"{generate_text(99, 60)} {generate_text(seed, rng.randint(3, 30))}"
        for seed in range(100, 140)
    ]
    texts += [
        " ".join(generate_text(7, 400).split()[start : start + 200])
        for start in range(0, 200, 15)
    ]
    rng.shuffle(texts)
    assert collect_sorted_tuples(
        jaccard_join(create_corpus(spark, texts), block_rows=16), *RESULT_COLUMNS
    ) == brute_force_jaccard_clusters(texts)


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    original_tiles, captured = links._tiles, []
    monkeypatch.setattr(
        links, "_tiles", lambda df: captured.append(original_tiles(df)) or captured[0]
    )
    result = jaccard_join(
        create_corpus(
            spark, [f"{generate_text(1, 200)} visitor {i}" for i in range(600)]
        ),
        block_rows=10,
    )
    assert collect_sorted_tuples(result.select("n_links", "class_id").distinct()) == [
        (599, 0)
    ]
    assert captured[0].count() <= 3 * 600


def test_links_edited_copies_without_pairwise_comparison_when_original_is_missing(
    spark, monkeypatch
):
    original_tiles = links._tiles
    captured = []
    rng = random.Random(2)
    monkeypatch.setattr(
        links, "_tiles", lambda df: captured.append(original_tiles(df)) or captured[0]
    )
    texts = [apply_random_edits(generate_text(1, 220), 2, rng) for _ in range(400)]
    assert collect_sorted_tuples(
        jaccard_join(create_corpus(spark, texts), block_rows=10), *RESULT_COLUMNS
    ) == brute_force_jaccard_clusters(texts)
    assert captured[0].isEmpty()


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    words = [f"w{i}" for i in range(30)]
    texts = [" ".join(words[:count]) for count in (12, 14, 17)] + [
        "a b",
        "A  b",
        "a b c",
        "",
        "",
        None,
        None,
    ]
    result = collect_sorted_tuples(
        jaccard_join(create_corpus(spark, texts)), *RESULT_COLUMNS
    )
    assert result == brute_force_jaccard_clusters(texts)
    assert [row[2] for row in result] == [0, 0, 2, 3, 3, 5, 6, 7, 8, 9]


def test_compares_long_texts_without_truncation_at_custom_threshold(spark):
    prefix = generate_text(1, 30_000)
    texts = [
        f"{prefix} {generate_text(2, 20_000)}",
        f"{prefix} {generate_text(3, 20_000)}",
        prefix,
    ]
    result = collect_sorted_tuples(
        jaccard_join(create_corpus(spark, texts), forest=LshForest(threshold=0.5)),
        *RESULT_COLUMNS,
    )
    assert (
        result
        == brute_force_jaccard_clusters(texts, 0.5)
        == [(0, 1, 0, True), (1, 1, 0, False), (2, 2, 0, False)]
    )


def test_deduplicates_dirty_corpus(spark):
    docs = create_dirty_corpus(spark)
    docs = docs.union(docs.filter("doc_id = 22").replace(22, 99, "doc_id"))
    clusters_df = jaccard_join(docs)
    assert collect_sorted_tuples(clusters_df, "doc_id") == collect_sorted_tuples(
        docs.select("doc_id").dropna().distinct()
    )
    assert collect_sorted_tuples(
        clusters_df.filter("n_links > 0"), *RESULT_COLUMNS
    ) == [(22, 1, 22, True), (99, 1, 22, False)]
    assert collect_sorted_tuples(
        drop_near_duplicates(docs, clusters_df)
    ) == collect_sorted_tuples(docs.filter("doc_id IS DISTINCT FROM 99"))


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_corpus(spark, [])).collect() == []
