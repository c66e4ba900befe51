import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimhistory.llm import mix_schedule
from dimhistory.llm.mix_schedule import allocate_quotas, permute
from dimhistory.llm.source_mixing import mix_sources, compute_source_targets
from tests.llm.support import WORD_PATTERN, create_corpus, create_dirty_corpus
from tests.support import get_executed_plan, collect_sorted_tuples

SMALL_BLOCKS = {"block_tokens": 16, "shard_blocks": 8}
TEXTS = [
    " ".join(f"{doc_id}.{position}" for position in range(doc_id * 7 % 50))
    for doc_id in range(120)
]
SOURCES = ["a"] + ["b"] * 12 + ["c"] * 4 + [None] * 3


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        create_corpus(spark, TEXTS, source=SOURCES), (5, 2, 1), **SMALL_BLOCKS
    )


@given(st.integers(1, 600), st.integers(0, 2**63))
def test_permutations_are_one_to_one(size, key):
    assert sorted(
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
    ) == list(range(size))


@given(st.lists(st.integers(0, 300), min_size=1, max_size=6), st.integers(1, 50))
def test_batches_are_full_and_sum_to_quotas(quotas, batch_size):
    batches = [
        counts
        for _, counts in allocate_quotas(
            np.array(quotas), batch_size, np.random.default_rng(0)
        )
    ]
    assert all(counts.sum() == batch_size for counts in batches[:-1])
    assert sum(batches, np.zeros(len(quotas))).tolist() == quotas


def test_batch_counts_have_multinomial_variance():
    first_source_counts = [
        counts[0]
        for _, counts in allocate_quotas(
            np.array([30_000, 70_000]), 100, np.random.default_rng(0)
        )
    ]
    assert np.var(first_source_counts) == pytest.approx(100 * 0.3 * 0.7, rel=0.2)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert compute_source_targets([1, 20, 79], [5, 2, 1], 1, 3) == [3, 60, 37]
    assert compute_source_targets([0, 10, 10], [5, 0, 1], 2, 3) == [0, 0, 30]


def test_sources_meet_targets_and_documents_stay_within_epoch_bounds(mix):
    usage_df = mix.usage()
    source_totals = collect_sorted_tuples(
        usage_df.groupBy("source", "source_size", "target").sum("taken")
    )
    assert all(
        abs(sampled_tokens - target) <= 0.5
        for _, _, target, sampled_tokens in source_totals
    )
    assert [target for source, size, target, _ in source_totals if source == "a"] == [
        3 * source_totals[1][1]
    ]
    assert sum(target for _, _, target, _ in source_totals) == pytest.approx(
        len(" ".join(TEXTS).split())
    )
    epochs = F.col("target") / F.col("source_size")
    min_tokens = F.floor(epochs) * F.col("size")
    max_tokens = F.ceil(epochs) * F.col("size")
    assert usage_df.filter(
        F.col("taken").between(min_tokens, max_tokens)
    ).count() == len(TEXTS)


def test_blocks_and_passages_contain_exactly_the_sampled_tokens(mix):
    blocks = mix.blocks().collect()
    packed_token_counts = Counter(token for block in blocks for token in block.tokens)
    assert packed_token_counts == Counter(
        token for row in mix.passages().collect() for token in row.text.split()
    )
    counts_by_doc_id = Counter(
        int(token.partition(".")[0]) for token in packed_token_counts.elements()
    )
    assert counts_by_doc_id == Counter(
        dict(mix.usage().select("doc_id", "taken").collect())
    )
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(slot, 8) for slot in range(len(blocks))
    ]
    assert sum(len(block.tokens) != 16 for block in blocks) <= 3 * 4


def test_slot_join_uses_sort_merge_instead_of_broadcast(mix):
    assert re.search(
        r"SortMergeJoin \[source_no#\w+, block#",
        get_executed_plan(mix.manifest.select("*")),
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, mix, settings, as_if_large):
    settings({"spark.sql.shuffle.partitions": 9})
    docs_df = create_corpus(spark, TEXTS, source=SOURCES).repartition(5)
    assert collect_sorted_tuples(
        mix_sources(docs_df, (5, 2, 1), **SMALL_BLOCKS).manifest
    ) == collect_sorted_tuples(mix.manifest)
    assert collect_sorted_tuples(
        mix_sources(docs_df, (5, 2, 1), seed=1, **SMALL_BLOCKS).usage()
    ) != collect_sorted_tuples(mix.usage())


def test_allocating_shards_within_tasks_selects_same_blocks(spark, mix, monkeypatch):
    monkeypatch.setattr(mix_schedule, "MAX_RANGES", 3)
    task_allocated_mix = mix_sources(
        create_corpus(spark, TEXTS, source=SOURCES), (5, 2, 1), **SMALL_BLOCKS
    )
    assert collect_sorted_tuples(task_allocated_mix.usage()) == collect_sorted_tuples(
        mix.usage()
    )
    assert set(
        collect_sorted_tuples(task_allocated_mix.manifest, "shard", "slot")
    ) == set(collect_sorted_tuples(mix.manifest, "shard", "slot"))


def test_handles_dirty_corpus(spark):
    docs_df = create_dirty_corpus(spark)
    dirty_mix = mix_sources(docs_df, {"web": 1, None: 1})
    distinct_rows = docs_df.distinct().collect()
    assert Counter(
        collect_sorted_tuples(dirty_mix.usage(), "doc_id", "size", "taken")
    ) == Counter(
        (
            row.doc_id,
            size := len(WORD_PATTERN.findall(row.text or "")),
            3 * size * (row.source != "odd"),
        )
        for row in distinct_rows
    )
    passages_df = dirty_mix.passages()
    assert passages_df.columns == docs_df.columns
    expected = {
        (row.doc_id, row.text): 3
        for row in distinct_rows
        if row.text and row.source != "odd"
    }
    assert Counter(collect_sorted_tuples(passages_df, "doc_id", "text")) == expected


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_tokens_produces_empty_mix(spark, texts):
    empty_mix = mix_sources(create_corpus(spark, texts), (1,))
    assert collect_sorted_tuples(empty_mix.usage(), "size", "target", "taken") == [
        (0, 0, 0)
    ] * len(texts)
    assert empty_mix.blocks().collect() == empty_mix.passages().collect() == []
