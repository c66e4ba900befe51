"""Incremental, reversible deduplication of lines that occur in many documents.

Texts are split on ``\\n``; a null or empty text is one empty line. A line's key is the 128-bit hash of
the line after trimming ASCII whitespace and lowercasing A-Z. A key that meets the minimum length and
document count is a *duplicate*: its lines are kept only in its *owner*, the highest id that contains it.

Rows with the same id count as one document, and each is cleaned. Rows with a null id are not counted
and keep all their lines.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import Folder, materialize
from dimhistory.llm.frames import enrich_with_lookup, evaluate_once, sanitize_text
from dimhistory.llm.line_filters import ShardedFilter
from dimhistory.llm.ragged import offsets_to_row_indices
from dimhistory.llm.workers import ship_library, iter_slices
from dimhistory.operators.skew import broadcast_if_small, lookup_join

KEY_COLUMNS = ["key_high", "key_low"]
SETTINGS_FILE = "index.json"


@dataclass(frozen=True)
class LineDedupRule:
    """A trimmed line of at least ``min_chars`` code points is a duplicate once ``min_docs`` documents contain it."""

    min_chars: int = 20
    min_docs: int = 3


@dataclass(frozen=True)
class LineIndex:
    """Index of the lines in a changing set of documents. Every update returns a new index.

    ``references`` has one row per key and document, and ``counts`` has the exact ``n_docs`` and ``owner`` of
    each key. ``filters`` contain the duplicate keys and prefilter lines before the join with the counts.
    The counts determine when a key is added to or removed from its filter, and eliminate false positives.
    """

    rule: LineDedupRule
    references: DataFrame
    counts: DataFrame
    filters: ShardedFilter

    @classmethod
    def build(cls, docs: DataFrame, rule: LineDedupRule = LineDedupRule()) -> Self:
        return cls.of_lines(extract_line_keys(docs, rule), rule)

    @classmethod
    def of_lines(cls, lines: DataFrame, rule: LineDedupRule) -> Self:
        references = lines.select(*KEY_COLUMNS, "doc_id").distinct()
        counts = materialize(_count(references))
        return cls(
            rule,
            references,
            counts,
            ShardedFilter.of(counts.filter(F.col("n_docs") >= rule.min_docs)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        settings = json.loads(Folder(spark, path).read_text(SETTINGS_FILE))
        references, counts, filters = (
            spark.read.parquet(f"{path}/{name}") for name in settings["tables"]
        )
        return cls(
            LineDedupRule(**settings["rule"]),
            references,
            counts,
            ShardedFilter(settings["shards"], filters),
        )

    def save(self, path: str) -> None:
        """Write the index to a new folder. It cannot be loaded until the write is complete."""
        folder = Folder(self.counts.sparkSession, path)
        tables = {
            "references": self.references,
            "counts": self.counts,
            "filters": self.filters.table,
        }
        for name, df in tables.items():
            (folder / name).write_rows(df)
        settings = {
            "rule": asdict(self.rule),
            "shards": self.filters.shards,
            "tables": list(tables),
        }
        folder.publish_text(SETTINGS_FILE, json.dumps(settings))

    def insert(self, docs: DataFrame) -> Self:
        """Add the lines of ``docs`` to the index. Inserts are idempotent."""
        incoming_refs = extract_line_keys(docs, self.rule).select(
            *KEY_COLUMNS, "doc_id"
        )
        existing_refs = self.references.join(
            _materialize_doc_ids(incoming_refs), "doc_id", "left_semi"
        )
        new_refs = materialize(
            incoming_refs.distinct().join(
                existing_refs, incoming_refs.columns, "left_anti"
            )
        )
        changes = self._with_counts_before(_count(new_refs)).withColumns(
            {
                "n_docs": F.col("n_docs_before") + F.col("n_docs"),
                "owner": F.greatest("owner_before", "owner"),
            }
        )
        return self._changed(self.references.unionByName(new_refs), changes)

    def delete(self, docs: DataFrame) -> Self:
        """Remove documents from the index by ``doc_id``, as if they had never been inserted."""
        doc_ids = _materialize_doc_ids(docs)
        remaining_refs = self.references.join(doc_ids, "doc_id", "left_anti")
        removed_counts = materialize(
            self._with_counts_before(
                _count(self.references.join(doc_ids, "doc_id", "left_semi"))
            )
        )
        orphaned_keys = removed_counts.filter(
            F.col("owner") == F.col("owner_before")
        ).select(*KEY_COLUMNS)
        new_owners = (
            lookup_join(remaining_refs, orphaned_keys, KEY_COLUMNS, "left_semi")
            .groupBy(*KEY_COLUMNS)
            .agg(F.max("doc_id").alias("heir"))
        )
        changes = removed_counts.join(new_owners, KEY_COLUMNS, "left").withColumns(
            {
                "n_docs": F.col("n_docs_before") - F.col("n_docs"),
                "owner": F.coalesce("heir", "owner_before"),
            }
        )
        return self._changed(remaining_refs, changes)

    def clean(self, docs: DataFrame, lines: DataFrame | None = None) -> DataFrame:
        """Remove duplicate lines from ``text``. Pass ``lines`` to reuse the output of ``extract_line_keys``.

        Adds the original line count ``n_lines``, ``n_dropped``, and the ``dropped`` lines with their zero-based
        line numbers, for use by ``restore_lines``. A text with no dropped lines is unchanged, even if null.
        """
        candidates = materialize(
            self.filters.sift(
                extract_line_keys(docs, self.rule) if lines is None else lines
            )
        )
        owners = self.counts.filter(F.col("n_docs") >= self.rule.min_docs).select(
            *KEY_COLUMNS, "owner"
        )
        duplicates = lookup_join(candidates, owners, KEY_COLUMNS, "inner").filter(
            F.col("doc_id") != F.col("owner")
        )
        lines_to_drop = duplicates.groupBy("doc_id", "text_hash").agg(
            F.sort_array(F.collect_set("line_no")).alias("dropped")
        )
        enriched_docs = enrich_with_lookup(
            docs,
            lines_to_drop,
            {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")},
        )

        dropped_line_nos = F.col("dropped")

        def join_kept_lines(text_lines: Column) -> Column:
            kept_line_nos = F.array_except(
                F.sequence(F.lit(0), F.size(text_lines) - 1), dropped_line_nos
            )
            return F.array_join(
                F.transform(kept_line_nos, lambda i: text_lines[i]), "\n"
            )

        def get_dropped_lines(text_lines: Column) -> Column:
            return F.transform(
                dropped_line_nos,
                lambda i: F.struct(i.alias("line_no"), text_lines[i].alias("line")),
            )

        text_lines = F.split(F.coalesce("text", F.lit("")), "\n")
        return enriched_docs.withColumns(
            {
                "text": F.when(dropped_line_nos.isNull(), F.col("text")).otherwise(
                    evaluate_once(text_lines, join_kept_lines)
                ),
                "n_lines": F.size(text_lines).cast("bigint"),
                "n_dropped": F.zeroifnull(F.array_size(dropped_line_nos)).cast(
                    "bigint"
                ),
                "dropped": F.when(dropped_line_nos.isNull(), F.array()).otherwise(
                    evaluate_once(text_lines, get_dropped_lines)
                ),
            }
        )

    def _with_counts_before(self, deltas: DataFrame) -> DataFrame:
        """Add each key's previous count and owner. If the keys can be broadcast, only their counts are shuffled."""
        deltas = materialize(deltas)
        previous = self.counts.join(
            broadcast_if_small(deltas.select(*KEY_COLUMNS)), KEY_COLUMNS, "left_semi"
        )
        previous = previous.withColumnsRenamed(
            {"n_docs": "n_docs_before", "owner": "owner_before"}
        )
        return deltas.join(previous, KEY_COLUMNS, "left").fillna({"n_docs_before": 0})

    def _changed(self, references: DataFrame, changes: DataFrame) -> Self:
        changes = materialize(changes)
        unchanged = self.counts.join(
            broadcast_if_small(changes.select(*KEY_COLUMNS)), KEY_COLUMNS, "left_anti"
        )
        counts = unchanged.unionByName(
            changes.filter(F.col("n_docs") > 0).select(*unchanged.columns)
        )
        is_duplicate, was_duplicate = (
            F.col(name) >= self.rule.min_docs for name in ("n_docs", "n_docs_before")
        )
        filter_changes = changes.filter(is_duplicate != was_duplicate).select(
            *KEY_COLUMNS, is_duplicate.alias("is_held")
        )
        filters = self.filters.updated(filter_changes, counts.filter(is_duplicate))
        return replace(self, references=references, counts=counts, filters=filters)


def dedupe_lines(docs: DataFrame, rule: LineDedupRule = LineDedupRule()) -> DataFrame:
    """Index a corpus and remove its duplicate lines. See ``LineIndex.clean`` for the output columns."""
    lines = extract_line_keys(docs, rule)
    return LineIndex.of_lines(lines, rule).clean(docs, lines)


def restore_lines(cleaned: DataFrame) -> DataFrame:
    """Undo ``LineIndex.clean``, so that documents can be cleaned again after others are deleted."""
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1), F.col("dropped.line_no")
    )
    text_lines = F.slice(F.split("text", "\n"), 1, F.size(kept_line_nos))
    kept_lines = F.zip_with(
        kept_line_nos,
        text_lines,
        lambda i, line: F.struct(i.alias("line_no"), line.alias("line")),
    )
    original_text = F.array_join(
        F.sort_array(F.concat(kept_lines, "dropped"))["line"], "\n"
    )
    restored = cleaned.withColumn(
        "text", F.when(F.col("n_dropped") > 0, original_text).otherwise(F.col("text"))
    )
    return restored.drop("n_lines", "n_dropped", "dropped")


def extract_line_keys(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Materialize one row per line that meets the minimum length, with its document, ``line_no`` and key."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield _hash_lines(batch[row_slice], rule.min_chars)

    ship_library(docs.sparkSession)
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("text_hash"),
        sanitize_text().alias("text"),
    )
    schema = (
        "doc_id bigint, text_hash bigint, line_no int, key_high bigint, key_low bigint"
    )
    return materialize(texts.mapInArrow(hash_batches, schema))


def _hash_lines(docs: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    lines = pc.split_pattern(pc.ascii_lower(docs["text"]), "\n")
    normalized = pc.ascii_trim_whitespace(lines.flatten())
    offsets = lines.offsets.to_numpy()
    eligible_indices = np.flatnonzero(
        pc.utf8_length(normalized).to_numpy() >= min_chars
    )
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            normalized.take(eligible_indices).cast(pa.binary()).to_numpy(False),
        )
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    row_indices = offsets_to_row_indices(offsets)[eligible_indices]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(row_indices),
            "text_hash": docs["text_hash"].take(row_indices),
            "line_no": (eligible_indices - offsets[row_indices]).astype(np.int32),
            "key_high": high,
            "key_low": low,
        }
    )


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("n_docs"), F.max("doc_id").alias("owner")
    )


def _materialize_doc_ids(docs: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize(docs.select("doc_id").distinct()))
