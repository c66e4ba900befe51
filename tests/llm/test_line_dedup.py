import random
import string
from collections import defaultdict

import numpy as np
import pytest

from dimhistory.llm import line_filters
from dimhistory.llm.cuckoo import CuckooFilter, FilterFullError
from dimhistory.llm.line_dedup import LineIndex, dedupe_lines, restore_lines
from tests.llm.support import column, create_corpus, create_dirty_corpus, generate_text
from tests.support import collect_sorted_tuples

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BOILERPLATE_LINE = "twenty characters!!!"


def brute_force_line_dedup(texts):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWERCASE_MAP)

    ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line, doc_id):
        return (
            len(normalize(line)) < 20
            or len(ids_by_line[normalize(line)]) < 3
            or doc_id == max(ids_by_line[normalize(line)])
        )

    return {
        doc_id: "\n".join(
            line for line in texts[doc_id].split("\n") if should_keep(line, doc_id)
        )
        for doc_id in texts
    }


def generate_texts_with_shared_lines(doc_ids, pool_size):
    rng = random.Random(pool_size)
    return {
        doc_id: "\n".join(
            [
                BOILERPLATE_LINE,
                *(generate_text(rng.randrange(pool_size), 5) for _ in range(6)),
            ]
        )
        for doc_id in doc_ids
    }


def test_cuckoo_filter_has_no_false_negatives_few_false_positives_and_supports_deletion():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 210_000)
    cuckoo_filter = CuckooFilter.of(keys[:10_000])
    assert (
        cuckoo_filter.contains(keys[:10_000]).all()
        and cuckoo_filter.contains(keys[10_000:]).mean() < 3e-4
    )
    cuckoo_filter.delete(keys[:5_000])
    deserialized = CuckooFilter(cuckoo_filter.to_bytes())
    assert (
        deserialized.contains(keys[5_000:10_000]).all()
        and deserialized.contains(keys[:5_000]).sum() < 5
    )
    with pytest.raises(FilterFullError):
        deserialized.insert(keys[10_000:30_000])


def test_deduplicates_and_restores_lines_in_small_corpus(spark):
    short = "é" * 19
    accented = "É" * 20
    rare = "only two documents have this"
    texts = [
        f"{BOILERPLATE_LINE}\n{short}\n\t{BOILERPLATE_LINE.upper()} \r\n{rare}\n{rare}\n{accented}",
        BOILERPLATE_LINE,
        f"{short}\n{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\n{accented}\n",
        f"{rare}\n{short}\n{accented.lower()}",
        None,
    ]
    cleaned_df = dedupe_lines(create_corpus(spark, texts))
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "n_lines", "n_dropped", "text"
    ) == [
        (0, 6, 2, f"{short}\n{rare}\n{rare}\n{accented}"),
        (1, 1, 1, ""),
        (2, 5, 0, texts[2]),
        (3, 3, 0, texts[3]),
        (4, 1, 0, None),
    ]
    assert column(restore_lines(cleaned_df), "text") == dict(enumerate(texts))


def test_skewed_line_split_across_tasks_matches_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(line_filters, "PROBES_PER_TASK", 20)
    texts = generate_texts_with_shared_lines(range(150), 400)
    assert column(
        dedupe_lines(create_corpus(spark, texts)), "text"
    ) == brute_force_line_dedup(texts)


def test_filter_false_positives_do_not_drop_lines(spark, monkeypatch):
    monkeypatch.setattr(line_filters.ShardedFilter, "sift", lambda _, df: df)
    texts = generate_texts_with_shared_lines(range(20), 60)
    assert column(
        dedupe_lines(create_corpus(spark, texts)), "text"
    ) == brute_force_line_dedup(texts)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    old_texts = generate_texts_with_shared_lines(range(5), 20)
    new_texts = generate_texts_with_shared_lines(range(5, 150), 200)
    initial_index = LineIndex.build(create_corpus(spark, old_texts))
    initial_index.insert(create_corpus(spark, new_texts)).save(str(tmp_path / "index"))
    after_insert = LineIndex.load(spark, str(tmp_path / "index")).insert(
        create_corpus(spark, old_texts)
    )
    cleaned_df = after_insert.clean(create_corpus(spark, old_texts | new_texts))
    assert column(cleaned_df, "text") == brute_force_line_dedup(old_texts | new_texts)

    after_delete = after_insert.delete(
        create_corpus(spark, new_texts | {999: "never inserted"})
    )
    assert collect_sorted_tuples(after_delete.counts) == collect_sorted_tuples(
        initial_index.counts
    )
    assert (
        after_delete.filters.sift(after_insert.counts).count()
        == initial_index.counts.filter("n_docs >= 3").count()
    )
    assert column(
        after_delete.clean(restore_lines(cleaned_df.filter("doc_id < 5"))), "text"
    ) == brute_force_line_dedup(old_texts)


def test_removes_duplicate_lines_from_very_long_text(spark):
    texts = {
        0: f"{BOILERPLATE_LINE}\nshort\n" * 50_000,
        1: BOILERPLATE_LINE,
        2: BOILERPLATE_LINE,
    }
    assert column(
        dedupe_lines(create_corpus(spark, texts)), "text"
    ) == brute_force_line_dedup(texts)


def test_duplicate_rows_and_null_ids_do_not_inflate_document_frequency(spark):
    docs = create_dirty_corpus(spark)
    docs = docs.union(docs).union(docs)
    expected = collect_sorted_tuples(docs, "doc_id", "text", "0", "_salt")
    assert (
        collect_sorted_tuples(
            dedupe_lines(docs), "doc_id", "text", "n_dropped", "_salt"
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(create_corpus(spark, [])).collect() == []
