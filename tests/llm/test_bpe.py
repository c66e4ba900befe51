import hashlib
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dimhistory.llm import bpe
from dimhistory.llm.bpe_vocabulary import BpeVocabulary
from dimhistory.llm.inputs import resolve_vocabulary_path
from dimhistory.llm.jobs import BPE_FILE, bpe_digests
from dimhistory.llm.ragged import unpack_texts
from dimhistory.llm.transducer import Transducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus,
    create_dirty_corpus,
    read_texts,
)
from tests.support import create_df, collect_sorted_tuples

WORDS = st.text("abé", min_size=1, max_size=5)


@pytest.fixture(scope="module")
def vocabulary():
    return BpeVocabulary(resolve_vocabulary_path(BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_vocabulary_path(BPE_FILE))


def reference_encode_decode(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@given(st.dictionaries(WORDS, st.lists(st.integers(0, 3), max_size=4)), st.lists(WORDS))
def test_transducer_matches_lexicon_lookup(lexicon, extra_words):
    words = [*lexicon, *extra_words]
    transducer = Transducer.compile(
        {word.encode(): ids for word, ids in lexicon.items()}
    )
    is_known, ids, word_indices = transducer.translate(
        *unpack_texts(pa.array(words, pa.string()))
    )
    actual = [
        ids[word_indices == i].tolist() if is_known[i] else None
        for i in range(len(words))
    ]
    assert actual == [lexicon.get(word) for word in words]


def test_memory_mapped_transducer_shares_suffix_states(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"ed": 8, b"ing": 9}
    compiled = Transducer.compile(
        {
            stem + suffix: [stems[stem], suffixes[suffix]]
            for stem in stems
            for suffix in suffixes
        }
    )
    (tmp_path / "lexicon").write_bytes(compiled.array.tobytes())
    loaded = Transducer.open(str(tmp_path / "lexicon"))
    assert isinstance(loaded.array.base, np.memmap)
    assert loaded.states == len(
        ["start", "w|t", "a", "l", "k", "e", "i", "n", "d|g", "end"]
    )
    assert loaded.translate(*unpack_texts(pa.array(["talking"])))[1].tolist() == [2, 9]


def test_pretokenization_matches_reference_across_unicode(vocabulary):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x10000),
        *range(0x10000, sys.maxunicode, 997),
    ]
    chunks = vocabulary.cutter.chunks(
        pa.array([f"A{chr(cp)}́!{chr(cp)}1" for cp in code_points])
    ).flatten()
    assert vocabulary.cutter.words(chunks).to_pylist() == list(
        map(vocabulary.cutter._by_tokenizer, chunks.to_pylist())
    )


@settings(deadline=None, max_examples=50)
@given(
    st.lists(
        st.text("aenorstß中", min_size=1, max_size=120)
        | st.integers(1, 150).map("a".__mul__),
        min_size=1,
    )
)
def test_short_and_long_out_of_lexicon_words_match_reference(
    vocabulary, library, words
):
    encoded = bpe._encode_words(pa.array(words), vocabulary, Transducer.compile({}))
    assert encoded.to_pylist() == [
        reference_encode_decode(library, word)[0] for word in words
    ]


@pytest.mark.parametrize("size", [0, 300])
def test_dirty_rows_match_reference_regardless_of_lexicon_size(
    spark, vocabulary, library, size
):
    docs = create_dirty_corpus(spark)
    rows = bpe.decode(
        bpe.encode(docs, bpe.compile_lexicon(docs, vocabulary, size=size)), vocabulary
    ).collect()
    assert len(rows) == docs.count()
    assert all(
        (row.ids, row.decoded) == reference_encode_decode(library, row.text)
        for row in rows
    )


def test_byte_level_vocabulary_round_trips_text(spark):
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    vocabulary = BpeVocabulary(path)
    tokenizer = Tokenizer.from_file(path)
    docs = create_corpus(
        spark,
        [*EDGE_CASE_TEXTS, "".join(random.Random(0).choices("abcdefgh", k=100_000))],
    )
    for row in bpe.decode(
        bpe.encode(docs, bpe.compile_lexicon(docs, vocabulary)), vocabulary
    ).collect():
        assert (row.ids, row.decoded) == (
            reference_encode_decode(tokenizer, row.text)[0],
            row.text or "",
        )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([320, None, -1, 10**6, 321],)]
    )
    assert collect_sorted_tuples(bpe.decode(ids_df, vocabulary), "decoded") == [
        ("",),
        ("",),
        ("a</w> b</w>",),
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_corpus_and_null_text(spark, vocabulary, texts):
    docs = create_corpus(spark, texts)
    result = bpe.decode(
        bpe.encode(docs, bpe.compile_lexicon(docs, vocabulary)), vocabulary
    )
    assert collect_sorted_tuples(result, "ids", "decoded") == [([], "")] * len(texts)


def test_job_matches_reference_tokenizer(spark, medium_data, library):
    def compute_digests(text):
        ids, decoded = reference_encode_decode(library, text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), decoded)
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in sorted(read_texts(medium_data).items())
    ]
    assert collect_sorted_tuples(bpe_digests(spark, medium_data)) == expected
