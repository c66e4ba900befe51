import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dimhistory.llm import language_id
from dimhistory.llm.frames import stratified_sample
from dimhistory.llm.inputs import DOCUMENTS
from dimhistory.llm.jobs import document_languages
from dimhistory.llm.language_id import (
    NgramHasher,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import column, create_corpus, create_dirty_corpus, generate_text
from tests.support import collect_sorted_tuples

LANGS = ["aa", "aa", "aa", "bb", "cc"]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_corpus(
            spark,
            [generate_text(seed, 40, LANGS[seed % 5]) for seed in range(100)],
            lang=LANGS,
        )
    )


def test_kernel_counts_distinct_shared_ngrams_of_every_length():
    def extract_ngrams(text):
        return {
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        }

    left, right = NgramHasher(longest=3, bits=20).presence(["Banana banana", "bandana"])
    assert np.count_nonzero(left & right) == len(
        extract_ngrams("banana banana") & extract_ngrams("bandana")
    )


def test_chunking_preserves_all_ngrams(monkeypatch):
    expected = NgramHasher().presence([generate_text(1, 200)])
    monkeypatch.setattr(language_id, "CHUNK_CHARS", 7)
    assert (NgramHasher().presence([generate_text(1, 200)]) == expected).all()


def test_identifies_language_of_unseen_texts(spark, model):
    docs = create_corpus(
        spark,
        [generate_text(500 + seed, 8, LANGS[seed % 5]) for seed in range(50)],
        lang=LANGS,
    )
    assert all(
        row.lang_pred == row.lang and 0.4 < row.score <= 1
        for row in identify_languages(docs, model).collect()
    )


def test_long_text_is_not_truncated(model):
    assert model.predict(pa.array(["ka " * 200_000 + generate_text(1, 300, "cc")]))[
        0
    ] == ["cc"]


def test_texts_without_letters_are_undetermined_and_unseen_scripts_score_low(
    spark, model
):
    docs = create_corpus(spark, [None, "", "12 + 3", "中文的句子"])
    predictions = collect_sorted_tuples(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert predictions[:3] == [(0, "und", 0), (1, "und", 0), (2, "und", 0)]
    assert predictions[3][1] in LANGS and predictions[3][2] < 0.15


def test_score_is_independent_of_batch(model):
    texts = [generate_text(seed, 30) for seed in range(40)]
    assert (
        model.predict(pa.array(texts))[1][33]
        == model.predict(pa.array(texts[33:34]))[1][0]
    )


def test_stratified_sample_caps_rows_per_language(spark):
    docs = create_corpus(
        spark,
        [generate_text(seed, 5) for seed in range(1000)],
        lang=["big"] * 198 + ["small", None],
    )
    sample = stratified_sample(docs.select("lang", "text"), "lang", 50)
    assert collect_sorted_tuples(sample.groupBy("lang").count()) == [
        ("big", 50),
        ("small", 5),
    ]


def test_preserves_all_dirty_rows(spark):
    docs = create_dirty_corpus(spark)
    predictions_df = identify_languages(docs, fit_language_model(docs))
    assert predictions_df.columns == docs.columns
    assert collect_sorted_tuples(
        predictions_df, "doc_id", "text"
    ) == collect_sorted_tuples(docs, "doc_id", "text")
    assert column(predictions_df, "lang_pred")[40] == "aa"


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(create_corpus(spark, []))
    assert collect_sorted_tuples(
        identify_languages(create_corpus(spark, ["kalo"]), model), "lang_pred", "score"
    ) == [("und", 0)]
    assert identify_languages(create_corpus(spark, []), model).collect() == []


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs = DOCUMENTS.read(spark, medium_data)
    true_labels = column(docs, "lang")
    rows = document_languages(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.99
    )

    masked_lang = F.when(
        F.col("doc_id").isin([row.doc_id for row in rows if row.held_out]), "xx"
    ).otherwise(F.col("lang"))
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(document_languages(spark, str(tmp_path)).collect()) == sorted(rows)
