import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from dimhistory.llm.inputs import resolve_vocabulary_path
from dimhistory.llm.jobs import SENTENCEPIECE_FILE, document_token_counts
from dimhistory.llm.token_counts import (
    UnigramModel,
    count_tokens,
    aggregate_token_counts,
)
from tests.llm.support import column, create_corpus, create_dirty_corpus, read_texts
from tests.support import collect_sorted_tuples

# Piece type enum values used in SentencePiece model files.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def write_unigram_file(path, piece_scores, byte_fallback):
    """Write a SentencePiece model in protobuf wire format with the given piece scores and no text normalization."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    entries = [
        ("<unk>", 0, UNKNOWN),
        *((f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)),
    ]
    entries += [(text, score, NORMAL) for text, score in piece_scores.items()]
    fallback_setting = b"\x98\x02" + bytes([byte_fallback])
    keep_whitespace_setting = b"\x20\x00"
    encoded_pieces = b"".join(encode_piece(*entry) for entry in entries)
    path.write_bytes(
        encoded_pieces
        + encode_field(2, fallback_setting)
        + encode_field(3, keep_whitespace_setting)
    )
    return str(path)


@pytest.fixture(scope="module")
def model(tmp_path_factory):
    """Build a model from the real vocabulary with synthetic scores coarse enough to tie often and sum exactly."""
    processor = SentencePieceProcessor(
        model_file=resolve_vocabulary_path(SENTENCEPIECE_FILE)
    )
    rng = random.Random(0)
    piece_scores = {
        processor.id_to_piece(piece_id): -rng.randint(8, 40) / 4
        for piece_id in range(259, len(processor))
    }
    return UnigramModel(
        write_unigram_file(
            tmp_path_factory.mktemp("unigram") / "model", piece_scores, True
        )
    )


def test_small_model_matches_hand_computed_results(tmp_path):
    piece_scores = {"▁": -1.5, "a": -2, "b": -2, "▁a": -2, "ab": -1, "▁abb": -9}
    model = UnigramModel(write_unigram_file(tmp_path / "model", piece_scores, False))
    token_counts, pretoken_counts, scores = model.count(
        pa.array(["a", "ab", "abb a", "é"])
    )
    assert list(zip(token_counts, pretoken_counts, scores)) == [
        (1, 1, -2),
        (2, 1, -2.5),
        (4, 2, -6.5),
        (2, 2, -20.5),
    ]


def test_shared_prefix_is_scored_once(model, monkeypatch):
    visited_code_points = []
    original_children = model._children
    monkeypatch.setattr(
        model,
        "_children",
        lambda level, *args: visited_code_points.extend(args[1])
        or original_children(level, *args),
    )
    model.count(pa.array(["walk walked walker walk", "walked"]))
    assert "".join(map(chr, visited_code_points)) == "▁walkedr"


@settings(deadline=None)
@given(st.lists(st.text("the ring.▁\n=é中\U0001f9ff") | st.text(), min_size=1))
def test_counts_match_sentencepiece(model, texts):
    assert model.count(pa.array(texts))[0].tolist() == [
        len(model.processor.encode(text)) for text in texts
    ]


@settings(deadline=None)
@given(st.text("▁the ring=é中\U0001f9ff", min_size=1, max_size=60))
def test_single_word_scoring_matches_trie_scoring(model, word):
    [count], [score] = model._terminals(pa.array([word]))
    assert model._alone(word) == (score, count)


def test_dirty_corpus_counts_match_sentencepiece(spark, model):
    docs_df = create_dirty_corpus(spark)
    counts_df = count_tokens(docs_df, model)
    rows = counts_df.collect()
    assert len(rows) == docs_df.count()
    assert all(
        row.n_tokens == len(model.processor.encode(row.text or "")) for row in rows
    )
    null_source_tokens = sum(row.n_tokens for row in rows if row.source is None)
    assert collect_sorted_tuples(
        aggregate_token_counts(counts_df, "source"), "source", "n_docs", "n_tokens"
    )[0] == (None, 2, null_source_tokens)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_tokens(spark, model, texts):
    counts_df = count_tokens(create_corpus(spark, texts), model)
    assert collect_sorted_tuples(counts_df, "n_tokens", "n_pretokens", "log_prob") == [
        (0, 0, 0)
    ] * len(texts)


def test_job_approximates_exact_counts_for_ranked_vocabulary(spark, medium_data):
    processor = SentencePieceProcessor(
        model_file=resolve_vocabulary_path(SENTENCEPIECE_FILE)
    )
    expected_counts = {
        doc_id: len(processor.encode(text))
        for doc_id, text in read_texts(medium_data).items()
    }
    actual_counts = column(document_token_counts(spark, medium_data), "n_tokens")
    assert sum(
        abs(actual_counts[doc_id] - expected_counts[doc_id])
        for doc_id in expected_counts
    ) < 0.03 * sum(expected_counts.values())
