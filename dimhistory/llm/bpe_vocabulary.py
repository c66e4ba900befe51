"""Pre-tokenization and byte-level merge rules loaded from a BPE tokenizer file."""

import heapq
import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dimhistory.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)

LONG_WORD_BYTES = 64
NO_MERGE = 2**31 - 1
WORD_LIST_TYPE = pa.list_(pa.string())

# The characters with Unicode's White_Space property.
WHITE_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Normalizers of a tokenizer that lowercases text and collapses whitespace.
LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Word pattern of such a tokenizer. Matches never contain whitespace.
LOWERCASE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LOWERCASE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": LOWERCASE_WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, otherwise a code point from 256 upward."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


BYTE_ALPHABET = _build_byte_alphabet()
CHAR_TO_BYTE = {ord(char): value for value, char in enumerate(BYTE_ALPHABET)}


def _token_to_bytes(token: str) -> bytes:
    return token.translate(CHAR_TO_BYTE).encode("latin-1")


class PreTokenizer:
    """Splits texts into special tokens and the normalized words that BPE merges are applied to.

    The tokenizer's own normalizer and pre-tokenizer define the result. Lowercasing tokenizers use an equivalent
    regex fast path, limited to characters old enough to be treated the same across Unicode versions.
    """

    def __init__(self, config: dict):
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

        steps = (config["normalizer"] or {}).get("normalizers"), config[
            "pre_tokenizer"
        ].get("pretokenizers")
        self.is_folding = steps == (
            LOWERCASE_NORMALIZERS,
            LOWERCASE_PRE_TOKENIZERS,
        ) and not re.search(r"\s", "".join(special_tokens))
        letters = _build_char_ranges(str.isalpha)
        numbers = _build_char_ranges(lambda char: unicodedata.category(char)[0] == "N")
        unicode_3_2_chars = _build_char_ranges(
            lambda char: unicodedata.ucd_3_2_0.category(char) != "Cn"
        )
        word_pattern = (
            LOWERCASE_WORD_PATTERN.replace(r"\p{L}", letters)
            .replace(r"\p{N}", numbers)
            .replace(r"\s", WHITE_SPACE)
        )
        self.word_or_break = re.compile(f"\n|{word_pattern}")
        self.newer_character = re.compile(f"[^{unicode_3_2_chars}]")

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split texts into chunks that can be pre-tokenized independently, so duplicates are processed only once."""
        return (
            pc.ascii_split_whitespace(texts)
            if self.is_folding
            else to_list_array(texts, np.arange(len(texts) + 1))
        )

    def words(self, chunks: pa.Array) -> pa.ListArray:
        chunk_texts = chunks.to_numpy(False)
        if not self.is_folding:
            return pa.array(map(self._by_tokenizer, chunk_texts), WORD_LIST_TYPE)
        lines = "\n".join([*chunk_texts, ""])
        positions = [
            match.start()
            for pattern in (self.special, self.newer_character)
            for match in pattern.finditer(lines)
        ]
        fallback_indices = np.unique(
            np.searchsorted(
                np.cumsum(pc.utf8_length(chunks).to_numpy() + 1), positions, "right"
            )
        )
        take_indices = np.arange(len(chunks))
        take_indices[fallback_indices] = len(chunks) + np.arange(len(fallback_indices))
        results = [
            self._by_pattern(lines),
            pa.array(
                map(self._by_tokenizer, chunk_texts[fallback_indices]), WORD_LIST_TYPE
            ),
        ]
        return pa.concat_arrays(results).take(take_indices)

    def _by_pattern(self, lines: str) -> pa.ListArray:
        # The tokenizer lowercases each character independently, so it does not apply the final sigma rule.
        normalized = unicodedata.normalize("NFC", lines).replace("Σ", "σ").lower()
        matches = pa.array(self.word_or_break.findall(normalized), pa.string())
        newline_indices = np.flatnonzero(pc.equal(matches, "\n"))
        return to_list_array(
            matches.filter(pc.not_equal(matches, "\n")),
            lengths_to_offsets(np.diff(newline_indices, prepend=-1) - 1),
        )

    def _by_tokenizer(self, text: str) -> list[str]:
        words = []
        for index, part in enumerate(self.special.split(text)):
            if index % 2:
                words.append(part)
            else:
                normalized = (
                    self.normalizer.normalize_str(part) if self.normalizer else part
                )
                words += [
                    _token_to_bytes(word).decode()
                    for word, _ in self.splitter.pre_tokenize_str(normalized)
                ]
        return words


class BpeVocabulary:
    """A byte-level BPE vocabulary loaded from a ``tokenizers`` file, with an optional end-of-word suffix."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_settings(config)
        model = config["model"]
        token_to_id = config["model"]["vocab"]
        self.cutter = PreTokenizer(config)
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.inner_ids = np.array([token_to_id[char] for char in BYTE_ALPHABET])
        self.final_ids = np.array(
            [
                token_to_id[char + (model["end_of_word_suffix"] or "")]
                for char in BYTE_ALPHABET
            ]
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.pairs = pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            np.int64,
        )
        self.merged_ids = np.array(
            [token_to_id[left + right] for left, right in merges], np.int64
        )

        self.joins_by_space = config["decoder"] is None
        to_bytes = str.encode if self.joins_by_space else _token_to_bytes
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (token_to_id | self.specials).items()
        }
        self.spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets],
            )
        if self.joins_by_space:
            return pc.binary_join(to_list_array(tokens, offsets), b" ").cast(
                pa.string()
            )
        texts = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts])

    def merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode non-empty words, yielding (token ids, word indices) with each word's ids contiguous and in order.

        Each iteration merges the lowest-rank pair in every word (leftmost on ties), until no merge applies.
        """
        symbols = self.inner_ids[data]
        word_indices = offsets_to_row_indices(offsets)
        symbols[offsets[1:] - 1] = self.final_ids[data[offsets[1:] - 1]]
        is_long = np.diff(offsets) > LONG_WORD_BYTES
        if is_long.any():
            ranks = {pair: rank for rank, pair in enumerate(self.pairs.tolist())}
            for word_index in np.flatnonzero(is_long):
                ids = self._merge_long(
                    symbols[offsets[word_index] : offsets[word_index + 1]].tolist(),
                    ranks,
                )
                yield np.array(ids), np.full(len(ids), word_index)
            symbols = symbols[~is_long[word_indices]]
            word_indices = word_indices[~is_long[word_indices]]

        ranks = self._ranks(symbols, word_indices, np.arange(len(symbols)))
        while len(symbols):
            word_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), word_starts
            )
            has_merge = best_merges >> 32 != NO_MERGE
            is_active = np.repeat(
                has_merge, np.diff(word_starts, append=len(word_indices))
            )
            yield symbols[~is_active], word_indices[~is_active]

            positions = best_merges[has_merge] & (2**32 - 1)
            symbols[positions] = self.merged_ids[ranks[positions]]
            is_active[positions + 1] = False
            ranks[positions] = ranks[positions - 1] = -1
            symbols = symbols[is_active]
            word_indices = word_indices[is_active]
            ranks = ranks[is_active]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks(symbols, word_indices, stale_positions)

    def _ranks(
        self, symbols: np.ndarray, word_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the symbol at each position and the next one in its word, or ``NO_MERGE``."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        ranks = self.pairs.get_indexer(
            symbols[positions] << 32 | symbols[next_positions]
        )
        return np.where(
            (ranks >= 0)
            & (next_positions > positions)
            & (word_indices[next_positions] == word_indices[positions]),
            ranks,
            NO_MERGE,
        )

    def _merge_long(self, symbols: list[int], ranks: dict[int, int]) -> list[int]:
        """Apply the same merges as ``merge`` to a single long word in O(n log n) time using a heap."""
        tombstone, end = -1, len(symbols)
        symbols.append(tombstone)
        prev_positions = list(range(-1, end))
        next_positions = list(range(1, end + 2))
        heap = []

        def get_rank(position: int) -> int | None:
            return (
                None
                if symbols[position] == tombstone
                else ranks.get(
                    symbols[position] << 32 | symbols[next_positions[position]]
                )
            )

        def push_candidate(position: int) -> None:
            if (rank := get_rank(position)) is not None:
                heapq.heappush(heap, (rank, position))

        for position in range(end):
            push_candidate(position)
        while heap:
            rank, position = heapq.heappop(heap)
            if get_rank(position) == rank:
                right_position = next_positions[position]
                symbols[position], symbols[right_position] = (
                    int(self.merged_ids[rank]),
                    tombstone,
                )
                (
                    next_positions[position],
                    prev_positions[next_positions[right_position]],
                ) = (next_positions[right_position], position)
                push_candidate(prev_positions[position])
                push_candidate(position)
        return [symbol for symbol in symbols if symbol != tombstone]


def _build_char_ranges(predicate: Callable[[str], bool]) -> str:
    """Build regex character class ranges for the Basic Multilingual Plane characters that satisfy ``predicate``."""
    runs = (
        list(run)
        for is_match, run in groupby(map(chr, range(2**16)), predicate)
        if is_match
    )
    return "".join(rf"\u{ord(run[0]):04x}-\u{ord(run[-1]):04x}" for run in runs)


def _validate_tokenizer_settings(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
    ):
        raise ValueError("not a byte-level BPE tokenizer")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    token_options = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        config["normalizer"]
    )
    unsupported += [
        name
        for name in token_options
        if any(token[name] for token in config["added_tokens"])
    ]
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"a {config['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(f"unsupported tokenizer settings: {', '.join(unsupported)}")
