"""Corpus pipeline: language filtering, line deduplication, near-duplicate removal, source mixing and BPE encoding.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
return the ``documents`` schema and drop any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import materialize
from dimhistory.llm import bpe
from dimhistory.llm.bpe_vocabulary import BpeVocabulary
from dimhistory.llm.frames import WORD_PATTERN
from dimhistory.llm.inputs import DOCUMENTS, resolve_vocabulary_path
from dimhistory.llm.jaccard_join import drop_near_duplicates, jaccard_join
from dimhistory.llm.jobs import BPE_FILE, SOURCE_WEIGHTS
from dimhistory.llm.language_id import (
    LETTER_PATTERN,
    fit_language_model,
    identify_languages,
)
from dimhistory.llm.line_dedup import dedupe_lines
from dimhistory.llm.source_mixing import mix_sources
from dimhistory.sources.frames import conform_to_schema

MIN_LANGUAGE_SCORE = 0.15


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that are null, contain no letters, or match none of the languages in ``lang``.

    A null ``lang`` is filled with the prediction. If no row is labeled, there is no training data, so
    every text containing a letter is kept. Rows are evaluated independently, regardless of their ids.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return conform_to_schema(
            docs.filter(F.col("text").rlike(LETTER_PATTERN)), DOCUMENTS.columns
        )
    accepted_df = identify_languages(docs, model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return conform_to_schema(
        accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")),
        DOCUMENTS.columns,
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each frequently duplicated line in only one document, and drop documents left with no words as a result.

    Rows with a null text or id pass through unchanged. Duplicate rows are processed identically.
    """
    return _refresh_n_chars(
        dedupe_lines(docs).filter(
            (F.col("n_dropped") == 0) | F.col("text").rlike(WORD_PATTERN)
        )
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Rows with no id or no words are unclustered and kept.

    Duplicate rows are kept or dropped together; source mixing treats them as one document.
    """
    return conform_to_schema(
        drop_near_duplicates(docs, jaccard_join(docs)), DOCUMENTS.columns
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight, emitting a full or partial document per epoch that samples it.

    Null is treated as a separate source, texts with no words are never sampled, and duplicate rows count once.
    """
    return _refresh_n_chars(
        mix_sources(
            conform_to_schema(docs, DOCUMENTS.columns), SOURCE_WEIGHTS
        ).passages()
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids``, token count and ``decoded`` text for each input row. A null text has no ids."""
    vocabulary = BpeVocabulary(resolve_vocabulary_path(BPE_FILE))
    encoded_df = bpe.encode_and_decode(docs, bpe.compile_lexicon(docs, vocabulary))
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        "decoded",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_class),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the checkpoint directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    return conform_to_schema(
        docs.withColumn("n_chars", F.length("text")), DOCUMENTS.columns
    )
