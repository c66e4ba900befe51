"""BPE encoding and decoding, with the corpus's frequent words compiled into a transducer.

Spark counts words across all documents. The most frequent are encoded once and compiled into a lexicon
file, which is distributed to every executor and memory-mapped by its workers. Tasks look up each distinct
word in a batch and run BPE merges only on misses. The lexicon is an optimization and never changes the ids.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.folders import materialize
from dimhistory.llm.bpe_vocabulary import LONG_WORD_BYTES, BpeVocabulary
from dimhistory.llm.frames import sanitize_text
from dimhistory.llm.ragged import (
    to_list_array,
    concat_lists_by_offsets,
    lengths_to_offsets,
    unpack_texts,
)
from dimhistory.llm.transducer import Transducer
from dimhistory.llm.workers import (
    with_arrow_columns,
    distribute_file,
    ship_library,
    iter_slices,
)

BATCH_BYTES = 2**21
COUNT_BATCH_BYTES = 2**23


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary and the ``SparkFiles`` name of its transducer in the current session."""

    vocabulary: BpeVocabulary
    file: str

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pre_tokenizer = self.vocabulary.cutter
        transducer = Transducer.open(SparkFiles.get(self.file))
        encode_words = partial(
            _encode_words, vocabulary=self.vocabulary, transducer=transducer
        )
        return _encode_distinct_parts(
            pre_tokenizer.chunks(texts),
            lambda chunks: _encode_distinct_parts(
                pre_tokenizer.words(chunks), encode_words
            ),
        )


def compile_lexicon(
    docs: DataFrame, vocabulary: BpeVocabulary, *, size: int = 50_000
) -> Lexicon:
    """Compile the special tokens and the words from up to ``size`` of the most frequent whitespace-delimited chunks."""
    space_prefixed_chunks = pc.binary_join_element_wise(
        "", _find_frequent_chunks(docs, size), " "
    )
    words = (
        vocabulary.cutter.words(
            vocabulary.cutter.chunks(space_prefixed_chunks).flatten()
        )
        .flatten()
        .unique()
    )
    entries = dict(
        zip(
            words.to_pylist(),
            _encode_words(words, vocabulary, Transducer.compile({})).to_pylist(),
        )
    )
    entries |= {token: [token_id] for token, token_id in vocabulary.specials.items()}
    transducer = Transducer.compile(
        {word.encode(): ids for word, ids in entries.items()}
    )
    return Lexicon(
        vocabulary, distribute_file(docs.sparkSession, transducer.array.tobytes())
    )


def encode(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add each text's token ``ids``, matching the ``tokenizers`` library with no extra tokens or truncation.

    Special tokens in a text map to their ids. Null and empty texts have no ids. Duplicate rows are preserved.
    """
    return with_arrow_columns(
        docs,
        lambda texts: [lexicon.encode(texts)],
        [sanitize_text()],
        "ids array<int>",
        BATCH_BYTES,
    )


def decode(encoded_df: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, matching the ``tokenizers`` library with special tokens kept.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are skipped, and a null
    array decodes to an empty string.
    """
    return with_arrow_columns(
        encoded_df,
        lambda ids: [vocabulary.decode(ids)],
        [F.col("ids")],
        "decoded string",
    )


def encode_and_decode(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = lexicon.encode(texts)
        return ids, lexicon.vocabulary.decode(ids)

    return with_arrow_columns(
        docs,
        round_trip,
        [sanitize_text()],
        "ids array<int>, decoded string",
        BATCH_BYTES,
    )


def _find_frequent_chunks(docs: DataFrame, size: int) -> pa.Array:
    """Return up to ``size`` of the most frequent chunks.

    The frequency cutoff comes from a histogram of the counts, so no task has to sort the full vocabulary.
    """
    ship_library(docs.sparkSession)
    batch_counts_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        _count_chunks, "chunk string, uses bigint"
    )
    totals_df = (
        batch_counts_df.filter(F.octet_length("chunk") <= LONG_WORD_BYTES)
        .groupBy("chunk")
        .agg(F.sum("uses").alias("uses"))
    )
    repeated_df = materialize(totals_df.filter(F.col("uses") > 1))
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("uses")))
    histogram_df = (
        repeated_df.groupBy("uses").count().withColumn("rank", cumulative_count)
    )
    min_frequency = (
        histogram_df.filter(F.col("rank") <= size).agg(F.min("uses")).first()[0]
    )
    return (
        repeated_df.filter(F.col("uses") >= min_frequency)
        .toArrow()["chunk"]
        .combine_chunks()
        .cast(pa.string())
    )


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], COUNT_BATCH_BYTES):
            counts = pc.value_counts(
                pc.ascii_split_whitespace(batch["text"][row_slice]).flatten()
            )
            yield pa.record_batch(counts.flatten(), ["chunk", "uses"])


def _encode_distinct_parts(
    parts: pa.ListArray, encode_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct part once and concatenate the ids of each row's parts in order."""
    dictionary_array = parts.flatten().dictionary_encode()
    return concat_lists_by_offsets(
        encode_fn(dictionary_array.dictionary).take(dictionary_array.indices),
        parts.offsets,
    )


def _encode_words(
    words: pa.Array, vocabulary: BpeVocabulary, transducer: Transducer
) -> pa.ListArray:
    is_hit, *lookup_result = transducer.translate(*unpack_texts(words))
    miss_indices = np.flatnonzero(~is_hit)
    merge_results = [
        (ids, miss_indices[word_indices])
        for ids, word_indices in vocabulary.merge(
            *unpack_texts(words.take(miss_indices))
        )
    ]
    ids, word_indices = map(np.concatenate, zip(lookup_result, *merge_results))
    ordered_ids = ids[np.argsort(word_indices, kind="stable")].astype(np.int32)
    return to_list_array(
        ordered_ids, lengths_to_offsets(np.bincount(word_indices, minlength=len(words)))
    )
