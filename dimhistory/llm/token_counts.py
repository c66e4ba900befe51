"""Count tokens under a unigram language model, sharing the Viterbi computation across common prefixes.

The best segmentation of a prefix depends only on that prefix. The distinct pre-tokens of a batch are
therefore inserted into a trie, the Viterbi forward score is computed once per node, and each pre-token's
terminal node stores its token count. The trie is built level by level, vectorized over all nodes in a
level. Tokens are never materialized, and no shuffle is needed.
"""

from collections import deque
from collections.abc import Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dimhistory.llm.frames import sanitize_text
from dimhistory.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    unpack_texts,
)
from dimhistory.llm.workers import with_arrow_columns

BATCH_BYTES = 2**22
TRIE_DEPTH = 128
CODE_POINT_BITS = 21
UNKNOWN_PENALTY = 10
ROOT, DEAD = 0, -1


class _TrieLevel(NamedTuple):
    """Viterbi state for one trie level, with one row per node. Column k refers to the ancestor k characters back.

    ``scores`` and ``counts`` describe the best segmentation ending at that ancestor, and ``states``
    identifies the piece prefix matched by the k characters after it.
    """

    scores: np.ndarray
    counts: np.ndarray
    states: np.ndarray


class UnigramModel:
    """The vocabulary pieces of a SentencePiece model file and their log-probabilities.

    Unigram models store log-probabilities as scores, so token counts match SentencePiece exactly. BPE models
    store only ranks, so probabilities are estimated with Zipf's law and token counts are approximate.
    """

    def __init__(self, path: str):
        self.processor = processor = SentencePieceProcessor(model_file=path)
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([processor.get_score(piece_id) for piece_id in normal_ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum()).astype(np.float32)
        self.byte_fallback = any(map(processor.is_byte, piece_ids))
        self._index(dict(zip(processor.id_to_piece(normal_ids), scores.tolist())))

    def _index(self, pieces: Mapping[str, float]) -> None:
        """Assign a state id to each piece prefix, and record which byte pairs are adjacent within any piece."""
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        state_by_prefix = {prefix: state_id for state_id, prefix in enumerate(prefixes)}
        self.arcs = pd.Index(
            [
                -1,
                *(
                    state_by_prefix[prefix[:-1]] << CODE_POINT_BITS | ord(prefix[-1])
                    for prefix in prefixes[1:]
                ),
            ]
        )
        self.piece_scores = np.array(
            [*(pieces.get(prefix, -np.inf) for prefix in prefixes), -np.inf]
        )
        self.pieces, self.longest_piece = pieces, max(map(len, pieces))
        self.unknown_score = min(pieces.values()) - UNKNOWN_PENALTY

        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[:, 0x80:0xC0] = False
        for left_byte, right_byte in {
            pair for piece in map(str.encode, pieces) for pair in zip(piece, piece[1:])
        }:
            self.may_cut[left_byte, right_byte] = False

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token count, pre-token count and log-probability of each text."""
        pretokens, offsets = self._pretokens(texts)
        encoded = pretokens.dictionary_encode()
        counts, scores = self._terminals(encoded.dictionary)
        indices = encoded.indices.to_numpy()
        token_counts = np.diff(lengths_to_offsets(counts[indices])[offsets])
        return (
            token_counts,
            np.diff(offsets),
            np.bincount(offsets_to_row_indices(offsets), scores[indices], len(texts)),
        )

    def _pretokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize the texts and split them at every boundary that no piece can span, such as the start of a word."""
        data, offsets = unpack_texts(
            pa.array(map(self.processor.normalize, texts.to_pylist()), pa.string())
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        pretokens = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        return pretokens, np.searchsorted(starts, offsets)

    def _terminals(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Insert distinct words into the trie and return the token count and score at each word's terminal node."""
        code_points = np.frombuffer(
            unpack_texts(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        counts = np.zeros(len(words), np.int64)
        scores = np.zeros(len(words))
        is_long = np.diff(offsets) > TRIE_DEPTH
        for word_idx in np.flatnonzero(is_long):
            scores[word_idx], counts[word_idx] = self._alone(words[word_idx].as_py())

        level = _TrieLevel(
            np.zeros((1, 1)), np.zeros((1, 1), np.int32), np.full((1, 1), ROOT)
        )
        active_words = np.flatnonzero(~is_long)
        positions = offsets[active_words]
        nodes = np.zeros(len(active_words), np.int64)
        while len(active_words):
            nodes, edges = pd.factorize(
                nodes << CODE_POINT_BITS | code_points[positions]
            )
            level = self._children(
                level, edges >> CODE_POINT_BITS, edges & (2**CODE_POINT_BITS - 1)
            )
            at_end = positions + 1 == offsets[active_words + 1]
            counts[active_words[at_end]], scores[active_words[at_end]] = (
                level.counts[nodes[at_end], 0],
                level.scores[nodes[at_end], 0],
            )
            active_words = active_words[~at_end]
            positions = positions[~at_end] + 1
            nodes = nodes[~at_end]
        return counts, scores

    def _alone(self, word: str) -> tuple[float, int]:
        """Run scalar Viterbi on one very long word, which would otherwise be the only node on most trie levels."""
        recent_best = deque([(0.0, 0)], self.longest_piece)
        for end, char in enumerate(word, start=1):
            candidates = [
                (score + self.pieces[word[start:end]], count + 1)
                for start, (score, count) in enumerate(
                    recent_best, end - len(recent_best)
                )
                if word[start:end] in self.pieces
            ]
            if char not in self.pieces:
                fallback_tokens = len(char.encode()) if self.byte_fallback else 1
                candidates.append(
                    (
                        recent_best[-1][0] + self.unknown_score,
                        recent_best[-1][1] + fallback_tokens,
                    )
                )
            recent_best.append(max(candidates, key=itemgetter(0)))
        return recent_best[-1]

    def _children(
        self, level: _TrieLevel, parents: np.ndarray, code_points: np.ndarray
    ) -> _TrieLevel:
        """Run one Viterbi step for all nodes of the next level. Ties are broken in favor of the longest final piece."""
        scores, counts, states = (array[parents] for array in level)
        is_active = states != DEAD
        states[is_active] = self.arcs.get_indexer(
            (states << CODE_POINT_BITS | code_points[:, None])[is_active]
        )
        piece_scores = self.piece_scores[states]
        is_unknown = np.isinf(piece_scores[:, 0])
        piece_scores[is_unknown, 0] = self.unknown_score

        path_scores = scores + piece_scores
        nodes = np.arange(len(code_points))
        backpointers = path_scores.shape[1] - 1 - path_scores[:, ::-1].argmax(axis=1)
        added_tokens = 1 + np.digitize(code_points, [0x80, 0x800, 0x10000]) * (
            is_unknown & (backpointers == 0) & self.byte_fallback
        )
        lookback = np.flatnonzero((states != DEAD).any(axis=0)).max(initial=-1) + 1
        return _TrieLevel(
            np.column_stack([path_scores[nodes, backpointers], scores[:, :lookback]]),
            np.column_stack(
                [
                    (counts[nodes, backpointers] + added_tokens).astype(np.int32),
                    counts[:, :lookback],
                ]
            ),
            np.column_stack([np.full(len(code_points), ROOT), states[:, :lookback]]),
        )


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_tokens`` and ``log_prob`` for the most likely segmentation of each full text, plus ``n_pretokens``.

    An out-of-vocabulary character counts as one token per UTF-8 byte if the model has byte fallback, and as
    one token otherwise. Null or empty text yields zeros. Rows are processed independently, so duplicates
    are preserved.
    """
    schema = "n_tokens bigint, n_pretokens bigint, log_prob double"
    return with_arrow_columns(docs, model.count, [sanitize_text()], schema, BATCH_BYTES)


def aggregate_token_counts(token_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Return the document count, token count and bytes per token for each group. Null keys form their own group."""
    return token_counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_docs"),
        F.zeroifnull(F.sum("n_tokens")).alias("n_tokens"),
        F.try_divide(F.sum(F.octet_length("text")), F.sum("n_tokens")).alias(
            "bytes_per_token"
        ),
    )
