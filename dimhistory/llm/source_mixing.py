"""Mix data sources according to target weights, in fixed-size token blocks.

A token is a word delimited by ASCII whitespace. Each source's documents are concatenated in pseudorandom
order and split into blocks. ``mix_schedule`` assigns a block to every output slot, and a join on the block
index maps each slot to its document spans. Planning uses only token counts; the text is joined in only by
``MixedCorpus.blocks`` and ``MixedCorpus.passages``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.folders import materialize, unique_name
from dimhistory.llm.frames import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    enrich_with_lookup,
    collect_at_most,
    evaluate_once,
    sanitize_text,
    with_struct_fields,
)
from dimhistory.llm.mix_schedule import MixSchedule

MAX_SOURCES = 10_000
BUCKET_DOCS = 100_000
BUCKETS_PER_TASK = 8

# A hash that orders documents within their source, and a tie-breaker hash that makes the key unique.
SORT_KEY = ["draw", "tag"]

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixedCorpus:
    """The result of ``mix_sources``.

    ``documents`` holds each document's ``size`` and the ``source_size`` and ``target`` of its source.

    ``manifest`` has one row per slot and document in that slot: ``length`` tokens of the document, starting
    at token offset ``first``, are placed at position ``at`` of the given ``shard`` and ``slot``.
    """

    docs: DataFrame
    documents: DataFrame
    manifest: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return one row per document with the number of tokens ``taken`` from it, including repeats."""
        usage_df = self.manifest.groupBy(*SORT_KEY).agg(F.sum("length").alias("taken"))
        return self.documents.join(usage_df, SORT_KEY, "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the packed blocks: the ``source`` and ``tokens`` array for each ``shard`` and ``slot``."""
        spans_df = self.manifest.groupBy(*SORT_KEY).agg(
            F.collect_list(F.struct("*")).alias("pieces")
        )
        texts_df = self.docs.select(
            *_build_sort_key(self.seed), "source", sanitize_text().alias("text")
        ).dropDuplicates(SORT_KEY)

        def attach_span_tokens(tokens: Column) -> Column:
            return F.transform(
                "pieces",
                lambda span: span.withField("tokens", _slice_tokens(tokens, span)),
            )

        tokens = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
        span_tokens_df = texts_df.join(spans_df, SORT_KEY).select(
            "source", F.inline(evaluate_once(tokens, attach_span_tokens))
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("at", "tokens")))
        return span_tokens_df.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_spans["tokens"]).alias("tokens")
        )

    def passages(self) -> DataFrame:
        """Return the mix as input-style rows: one per document and ``epoch`` that samples it, with the sampled ``text``.

        This is the full text, unless the source's final epoch samples only some of the document's blocks.
        """
        epochs_df = self.manifest.groupBy(*SORT_KEY, "epoch").agg(
            F.sort_array(F.collect_list(F.struct("first", "length"))).alias("spans"),
            (F.sum("length") == F.max("size")).alias("is_whole"),
        )
        epoch_struct = F.struct(
            "epoch", F.when(~F.col("is_whole"), F.col("spans")).alias("spans")
        )
        key_cols = {name: unique_name() for name in SORT_KEY}
        epochs_col = unique_name()
        keyed_df = self.docs.withColumns(
            dict(zip(key_cols.values(), _build_sort_key(self.seed)))
        ).dropDuplicates([*key_cols.values()])
        lookup_df = epochs_df.groupBy(*SORT_KEY).agg(
            F.collect_list(epoch_struct).alias(epochs_col)
        )
        sampled_df = enrich_with_lookup(
            keyed_df, lookup_df, {name: F.col(key_cols[name]) for name in SORT_KEY}
        ).withColumn(epochs_col, F.explode(epochs_col))

        spans = F.col(epochs_col)["spans"]

        def extract_span_text(tokens: Column) -> Column:
            return F.array_join(
                F.flatten(F.transform(spans, lambda span: _slice_tokens(tokens, span))),
                "",
            )

        partial_text = evaluate_once(
            F.regexp_extract_all(
                sanitize_text(), F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            ),
            extract_span_text,
        )
        text = F.when(spans.isNull(), F.col("text")).otherwise(partial_text)
        passage = F.struct(
            text.alias("text"), F.col(epochs_col)["epoch"].alias("epoch")
        )
        return with_struct_fields(sampled_df, passage).drop(
            epochs_col, *key_cols.values()
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 1_024,
    shard_blocks: int = 4_096,
    seed: int = 0,
) -> MixedCorpus:
    """Mix documents by ``source`` weight, with a token budget of ``share`` times the total token count.

    ``weights`` maps sources to weights, defaulting to 0; a sequence is cycled over the sources in code
    point order, nulls last. See ``compute_source_targets`` for the targets, which are met to the nearest
    token. No document is sampled more than ``max_epochs`` times, and the result is deterministic.

    A null source is treated as a separate source. Null or empty text has size 0 and is never sampled. Rows
    are deduplicated on ``doc_id``, source and text; otherwise, ids may be null or duplicated.
    """
    spark = docs.sparkSession
    size = F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("bigint")
    doc_sizes_df = materialize(
        docs.select(
            *_build_sort_key(seed), "doc_id", "source", size.alias("size")
        ).distinct()
    )
    tokens_by_source = dict(
        collect_at_most(
            doc_sizes_df.groupBy("source").sum("size"), MAX_SOURCES, "sources"
        )
    )
    sources = sorted(tokens_by_source, key=lambda source: (source is None, source))
    sizes = [tokens_by_source[source] for source in sources]
    if not isinstance(weights, Mapping):
        weights = dict(zip(sources, cycle(weights)))
    targets = compute_source_targets(
        sizes, [weights.get(source, 0) for source in sources], share, max_epochs
    )

    plan = {
        "name": sources,
        "source_no": range(len(sources)),
        "source_size": sizes,
        "target": [*map(float, targets)],
    }
    plan = spark.createDataFrame(
        pa.table(plan), "name string, source_no long, source_size long, target double"
    )
    documents_df = doc_sizes_df.join(
        F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")

    rounded_targets = [round(target) for target in targets]
    schedule = MixSchedule(
        np.array(sizes, np.int64),
        np.array(rounded_targets, np.int64),
        block_tokens,
        shard_blocks,
        seed,
    )
    # Force a sort-merge join: Spark underestimates the slots from the few ranges that generate them and would broadcast them.
    slots_df = schedule.slots(spark).hint("merge")
    slot_spans_df = slots_df.join(
        _pack_documents(documents_df, doc_sizes_df.count(), block_tokens),
        ["source_no", "block"],
    )
    manifest_df = slot_spans_df.withColumn(
        "length", F.least("length", F.col("tokens") - F.col("at"))
    ).filter(F.col("length") > 0)
    return MixedCorpus(docs, documents_df, manifest_df.drop("tokens"), seed)


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_epochs: int
) -> list[Fraction]:
    """Allocate tokens by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction()] * len(sizes)
    remaining_tokens = Fraction(share) * sum(sizes)
    remaining_weight = sum(weights)
    # Process sources in the order they reach their cap, so a single pass is enough.
    for source_idx in sorted(
        np.flatnonzero(weights), key=lambda idx: sizes[idx] / weights[idx]
    ):
        targets[source_idx] = min(
            remaining_tokens * weights[source_idx] / remaining_weight,
            Fraction(max_epochs * sizes[source_idx]),
        )
        remaining_tokens = remaining_tokens - targets[source_idx]
        remaining_weight = remaining_weight - weights[source_idx]
    return targets


def _pack_documents(
    documents: DataFrame, num_docs: int, block_tokens: int
) -> DataFrame:
    """Pack each source's documents into blocks, returning one row per document and block it overlaps.

    A document's start offset is a prefix sum over its source. It is computed within hash buckets and then
    across the bucket totals, so no single task processes an entire source.
    """
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_bits = max(
        num_partitions * BUCKETS_PER_TASK, num_docs // BUCKET_DOCS
    ).bit_length()
    bucketed_df = documents.filter(F.col("size") > 0).withColumn(
        "bucket", F.shiftright("draw", 64 - bucket_bits)
    )
    bucket_cols = ["source_no", "bucket"]

    def sum_preceding_sizes(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - F.col("size")

    bucket_totals_df = bucketed_df.groupBy(*bucket_cols).agg(
        F.sum("size").alias("size")
    )
    bucket_offsets_df = bucket_totals_df.select(
        *bucket_cols, sum_preceding_sizes(["source_no"], ["bucket"]).alias("base")
    )
    doc_offsets_df = bucketed_df.join(bucket_offsets_df, bucket_cols).withColumn(
        "start", F.col("base") + sum_preceding_sizes(bucket_cols, SORT_KEY)
    )

    blocks = F.sequence(
        F.expr(f"start div {block_tokens}"),
        F.expr(f"(start + size - 1) div {block_tokens}"),
    )
    relative_start = F.col("start") - F.col("block") * block_tokens
    offset_in_block = F.greatest(relative_start, F.lit(0))
    offset_in_doc = F.greatest(-relative_start, F.lit(0))
    length = F.least(F.col("size") - offset_in_doc, block_tokens - offset_in_block)
    return doc_offsets_df.withColumn("block", F.explode(blocks)).select(
        "source_no",
        "block",
        *SORT_KEY,
        "doc_id",
        "size",
        offset_in_block.alias("at"),
        offset_in_doc.alias("first"),
        length.alias("length"),
    )


def _build_sort_key(seed: int) -> list[Column]:
    return [
        F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw"),
        F.xxhash64("doc_id", F.isnull("source")).alias("tag"),
    ]


def _slice_tokens(tokens: Column, span: Column) -> Column:
    return F.slice(tokens, span["first"].cast("int") + 1, span["length"].cast("int"))
