"""Jobs that run each operator over a full input table and return one narrow row per document or vector."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm import bpe, quality_rules, secret_scan
from dimhistory.llm.bpe_vocabulary import BpeVocabulary
from dimhistory.llm.embedding_dedup import dedupe_embeddings
from dimhistory.llm.inputs import DOCUMENTS, EMBEDDINGS, LABELS, resolve_vocabulary_path
from dimhistory.llm.jaccard_join import jaccard_join
from dimhistory.llm.language_id import fit_language_model, identify_languages
from dimhistory.llm.line_dedup import dedupe_lines
from dimhistory.llm.quality_model import fit_quality_model, score_quality
from dimhistory.llm.source_mixing import mix_sources
from dimhistory.llm.token_counts import UnigramModel, count_tokens

__all__ = [
    "bpe_digests",
    "deduplicated_lines",
    "document_languages",
    "document_token_counts",
    "embedding_duplicates",
    "near_duplicate_classes",
    "quality_scores",
    "quality_verdicts",
    "secret_spans",
    "source_mix_usage",
]

SOURCE_WEIGHTS = (5, 2, 1)
BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    docs_df = DOCUMENTS.read(spark, sf_dir)
    is_held_out = _in_fold(1, of=3)
    predictions_df = identify_languages(
        docs_df.select("doc_id", "text"),
        fit_language_model(docs_df.filter(~is_held_out)),
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(
    spark: SparkSession, sf_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate embeddings and mark the smallest id in each cluster as kept."""
    return dedupe_embeddings(EMBEDDINGS.read(spark, sf_dir), threshold=threshold)


def source_mix_usage(spark: SparkSession, sf_dir: str, *, seed: int = 0) -> DataFrame:
    """Mix the sources, cycling through weights 5, 2 and 1, and count the words used from each document."""
    return mix_sources(DOCUMENTS.read(spark, sf_dir), SOURCE_WEIGHTS, seed=seed).usage()


def quality_scores(
    spark: SparkSession, sf_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Score the quality of every document, holding out a fifth of the labels from training.

    The only metadata feature is a log-scale bucket of the recorded size, so that the model does not
    favour or penalize an entire source or language.
    """
    size_bucket = F.floor(F.log1p(F.coalesce("n_chars", F.length("text"))))
    docs_df = DOCUMENTS.read(spark, sf_dir).select(
        "doc_id", "text", size_bucket.alias("size_class")
    )
    is_held_out = _in_fold(0, of=5)
    labels_df = (
        LABELS.read(spark, sf_dir)
        .filter(~is_held_out)
        .withColumnRenamed("quality", "label")
    )
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df, metadata=["size_class"])
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def bpe_digests(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode every document, returning its token count and checksums of the ids and decoded text."""
    docs_df = DOCUMENTS.read(spark, sf_dir).select("doc_id", "text")
    vocabulary = BpeVocabulary(resolve_vocabulary_path(BPE_FILE, tokenizer_dir))
    return bpe.encode_and_decode(
        docs_df, bpe.compile_lexicon(docs_df, vocabulary)
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in every document using a unigram model built from a SentencePiece vocabulary."""
    model = UnigramModel(resolve_vocabulary_path(SENTENCEPIECE_FILE, tokenizer_dir))
    return count_tokens(
        DOCUMENTS.read(spark, sf_dir).select("doc_id", "text"), model
    ).drop("text")


def quality_verdicts(
    spark: SparkSession, sf_dir: str, *, policy: int = quality_rules.LATEST_POLICY
) -> DataFrame:
    """Compute and store each document's quality metrics once, then apply the given quality policy version."""
    metrics_df = quality_rules.build_ledger(DOCUMENTS.read(spark, sf_dir))
    return quality_rules.apply_policy(metrics_df, policy).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.fails_policy(quality_rules.BASE_POLICY).alias("base_failed"),
        "kept",
        "failures",
        "reasons",
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return jaccard_join(DOCUMENTS.read(spark, sf_dir))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect secrets in every document using rules, plus formats learned from rule matches across the corpus."""
    docs_df = DOCUMENTS.read(spark, sf_dir).select("doc_id", "text")
    scanned_df = secret_scan.scan_secrets(
        docs_df, secret_scan.fit_secret_model(docs_df)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        _sha256(format_spans(filter_spans(*secret_scan.RULES))).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents, keeping each only in the last of them."""
    deduped_df = dedupe_lines(DOCUMENTS.read(spark, sf_dir).select("doc_id", "text"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256")
    )


def _in_fold(fold: int, *, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)
