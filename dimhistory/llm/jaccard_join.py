"""Self-join of documents on the Jaccard similarity of their word shingles.

A single scan computes LSH forest labels for each text, and only the labels are shuffled to generate
candidates. The candidates' texts are then fetched and compared blockwise on their full shingle sets;
``links`` distributes large groups of near-duplicates across tasks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.folders import materialize, unique_name
from dimhistory.llm.frames import enrich_with_lookup, sanitize_text
from dimhistory.llm.links import (
    ROUNDING_MARGIN,
    dedupe_exact,
    fingerprint,
    cluster_duplicates,
    count_shared_items,
)
from dimhistory.llm.lsh_forest import LshForest
from dimhistory.llm.ragged import (
    HASH_MULTIPLIERS,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    hash_words,
)
from dimhistory.llm.workers import with_arrow_columns
from dimhistory.operators.skew import broadcast_if_small, lookup_join

BLOCK_SHINGLES = 400_000
CENTRE_SAMPLE_SIZE = 15
CENTRE_SAMPLE_BLOCKS = 3


def jaccard_join(
    docs_df: DataFrame,
    *,
    shingle_words: int = 5,
    forest: LshForest = LshForest(),
    block_rows: int = 1_024,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``forest.threshold``.

    Returns one row per ``doc_id``: ``n_links`` is the number of documents linked to it, ``class_id`` is the
    smallest id in its connected component, and ``kept`` flags the row with that id. Pairs below the
    threshold are never linked and exact duplicates always are; see ``LshForest`` for recall on other pairs.

    Texts are split on ASCII whitespace and lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle. Texts that are null or have no words are never linked. Rows with a null id are
    dropped, rows that share an id are deduplicated, and other columns are ignored.
    """
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint").alias("id"), sanitize_text().alias("text")
    )
    texts_df = texts_df.withColumn("fingerprint", fingerprint("text"))

    def compute_sketches(batch: pa.Array) -> tuple[np.ndarray, pa.Array]:
        hashes, offsets = shingles(batch, shingle_words)
        labels = forest.labels(hashes, offsets)
        return np.diff(offsets), to_list_array(
            labels.ravel(), np.arange(len(offsets)) * forest.trees
        )

    sketches_df = with_arrow_columns(
        texts_df,
        compute_sketches,
        [F.col("text")],
        "shingles bigint, labels array<bigint>",
    ).select(
        "id",
        F.when(F.col("shingles") > 0, F.col("fingerprint")).alias("fingerprint"),
        F.struct("shingles", "labels").alias("content"),
    )
    deduped = dedupe_exact(sketches_df)

    load = F.greatest(F.lit(1 / block_rows), F.col("content.shingles") / BLOCK_SHINGLES)
    candidate_keys_df = deduped.originals.join(
        forest.candidate_groups(deduped.originals.select("id", "content.labels")), "id"
    )
    candidate_keys_df = materialize(
        candidate_keys_df.select(
            "id",
            "fingerprint",
            "copies",
            "groups",
            F.least(load, F.lit(1)).alias("load"),
        )
    )
    candidate_texts_df = texts_df.join(
        broadcast_if_small(candidate_keys_df), ["id", "fingerprint"]
    )
    candidates_df = materialize(
        candidate_texts_df.dropDuplicates(["id", "fingerprint"]).drop("fingerprint")
    )
    candidates_df = _mark_core_members(
        candidates_df, shingle_words, forest.threshold
    ).withColumnRenamed("text", "content")

    def find_similar_pairs(block: pa.Array, left: slice, right: slice) -> np.ndarray:
        return _match_by_jaccard(
            *shingles(block, shingle_words), left, right, forest.threshold
        )

    clusters_df = cluster_duplicates(deduped, candidates_df, find_similar_pairs)
    return clusters_df.select(
        F.col("id").alias("doc_id"), "class_id", "n_links", "kept"
    )


def drop_near_duplicates(docs_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Drop the documents whose ``kept`` flag from ``jaccard_join`` is false. Rows with a null id are retained."""
    flag_col = unique_name()
    duplicates_df = clusters_df.filter(~F.col("kept")).select(
        "doc_id", F.lit(True).alias(flag_col)
    )
    return (
        enrich_with_lookup(docs_df, duplicates_df, {"doc_id": F.col("doc_id")})
        .filter(F.col(flag_col).isNull())
        .drop(flag_col)
    )


def shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word shingle, including repeats, and each text's offset into the hashes."""
    word_hashes, word_offsets = hash_words(texts)
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that a short one still yields one full shingle.
    padding = (shingle_words - 1) * np.arange(len(word_offsets))
    padded = np.zeros(len(word_hashes) + padding[-1] + shingle_words - 1, np.uint64)
    padded[np.arange(len(word_hashes)) + np.repeat(padding[:-1], word_counts)] = (
        word_hashes
    )
    hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for position in range(shingle_words):
        hashes = (
            hashes * HASH_MULTIPLIERS[0] + padded[position : position + len(hashes)]
        )

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_offsets = lengths_to_offsets(shingle_counts)
    return (
        mix64(
            hashes[
                np.arange(shingle_offsets[-1])
                + np.repeat(
                    (word_offsets + padding - shingle_offsets)[:-1], shingle_counts
                )
            ]
        ),
        shingle_offsets,
    )


def _mark_core_members(
    candidates_df: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Set ``core`` for texts within half the threshold distance of an oversized group's centre.

    Jaccard distance satisfies the triangle inequality, so core members are linked without pairwise comparison.
    Any shingle set is a valid centre: the choice affects how much work is saved but cannot cause false positives.
    """
    assigned_df = candidates_df.withColumn("crowd", F.array_min("groups"))
    sample_ids_df = materialize(_sample_oversized_groups(assigned_df))
    if sample_ids_df.isEmpty():
        return candidates_df.withColumn("core", F.lit(None).cast("bigint"))

    def find_centre(sample: pa.Table) -> pa.Table:
        centre = _find_consensus_shingles(
            *shingles(sample.sort_by("id")["text"].combine_chunks(), shingle_words),
            threshold,
        )
        return pa.table({"crowd": sample["crowd"][:1], "centre": [centre.tobytes()]})

    def is_near_centre(texts: pa.Array, centres: pa.Array) -> list[np.ndarray]:
        is_close = np.zeros(len(texts), bool)
        for centre_bytes in centres.drop_null().unique():
            row_indices = np.flatnonzero(
                pc.equal(centres, centre_bytes).fill_null(False)
            )
            centre, (hashes, offsets) = np.frombuffer(
                centre_bytes.as_py(), np.uint64
            ), shingles(texts.take(row_indices), shingle_words)
            block = np.concatenate([centre, hashes]), np.concatenate(
                [[0], len(centre) + offsets]
            )
            is_close[row_indices] = _match_by_jaccard(
                *block,
                slice(0, 1),
                slice(1, len(row_indices) + 1),
                (1 + threshold) / 2 + ROUNDING_MARGIN,
            )
        return [is_close]

    grouped_samples = (
        assigned_df.join(broadcast_if_small(sample_ids_df), "id")
        .select("crowd", "id", "text")
        .groupBy("crowd")
    )
    centres_df = materialize(
        grouped_samples.applyInArrow(find_centre, "crowd bigint, centre binary")
    )
    joined_df = lookup_join(assigned_df, centres_df, ["crowd"], "left")
    flagged_df = with_arrow_columns(
        joined_df, is_near_centre, [F.col("text"), F.col("centre")], "is_close boolean"
    )
    return materialize(
        flagged_df.select(
            *candidates_df.columns,
            F.when(F.col("is_close"), F.col("crowd")).alias("core"),
        )
    )


def _sample_oversized_groups(assigned_df: DataFrame) -> DataFrame:
    """Sample up to ``CENTRE_SAMPLE_SIZE`` ids, fewer for long texts, from each group larger than one block."""
    id_hash = F.xxhash64("id")
    n_buckets = F.least(
        F.ceil(CENTRE_SAMPLE_BLOCKS / F.col("load")), F.lit(CENTRE_SAMPLE_SIZE)
    )
    buckets = assigned_df.groupBy("crowd", F.pmod(id_hash, n_buckets))
    bucket_samples_df = buckets.agg(
        F.sum("load").alias("load"), F.min_by("id", id_hash).alias("id")
    )
    groups_df = bucket_samples_df.groupBy("crowd").agg(
        F.sum("load").alias("load"), F.collect_list("id").alias("ids")
    )
    return groups_df.filter(F.col("load") > 1).select(F.explode("ids").alias("id"))


def _find_consensus_shingles(
    hashes: np.ndarray, offsets: np.ndarray, threshold: float
) -> np.ndarray:
    """Select shingles by majority vote among the text with the most matches and the texts it matches.

    Near-duplicates are edited in different places, so the consensus approximates their original text,
    which is half as far from each of them as they are from one another.
    """
    all_rows = slice(0, len(offsets) - 1)
    adjacency = _match_by_jaccard(
        hashes, offsets, all_rows, all_rows, threshold
    ) | np.eye(all_rows.stop, dtype=bool)
    shingle_sets = [
        np.unique(hashes[offsets[row] : offsets[row + 1]])
        for row in np.flatnonzero(max(adjacency, key=np.sum))
    ]
    unique_hashes, doc_counts = np.unique(
        np.concatenate(shingle_sets), return_counts=True
    )
    return unique_hashes[2 * doc_counts > doc_counts.max()]


def _match_by_jaccard(
    hashes: np.ndarray, offsets: np.ndarray, left: slice, right: slice, threshold: float
) -> np.ndarray:
    n_texts = len(offsets) - 1
    pair_keys = np.sort(
        np.unique(hashes, return_inverse=True)[1] * n_texts
        + offsets_to_row_indices(offsets)
    )
    shingle_ids, row_indices = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], n_texts
    )
    set_sizes = np.bincount(row_indices, minlength=n_texts)

    # Prune texts with too many unshared shingles to reach the threshold. This skips the matrix product
    # for most texts in a group that only has a passage in common.
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    may_match = (
        np.bincount(row_indices[is_shared], minlength=n_texts) / set_sizes >= threshold
    )
    mask = is_shared & may_match[row_indices]
    intersection_sizes = count_shared_items(
        row_indices[mask], shingle_ids[mask], left, right
    )
    return (
        intersection_sizes
        / (set_sizes[left, None] + set_sizes[right] - intersection_sizes)
        >= threshold
    )
