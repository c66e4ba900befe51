import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dimhistory.llm import quality_model
from dimhistory.llm.inputs import LABELS
from dimhistory.llm.jobs import quality_scores
from dimhistory.llm.quality_model import QualityModel, fit_quality_model, score_quality
from tests.llm.support import column, create_corpus, create_dirty_corpus, generate_text
from tests.support import create_df, collect_sorted_tuples


def labels(spark, rows):
    return create_df(spark, "doc_id bigint, label int", rows)


@pytest.fixture
def example():
    model = QualityModel(np.random.default_rng(0).normal(0, 0.3, (4, 60)))
    return model, model.features(
        pa.array([generate_text(1, 30), "", "A a b!"]), pa.array([[3], [4], [-5]])
    )


def test_linear_time_score_matches_pairwise_sum(example):
    model, features = example
    weights = model.parameters[0]
    factors = model.parameters[1:].T
    for row, logit in enumerate(model.forward(features)[0]):
        row_features = list(
            zip(
                features.columns[features.rows == row],
                features.values[features.rows == row],
            )
        )
        interactions = sum(
            factors[i] @ factors[j] * x * y
            for (i, x), (j, y) in combinations(row_features, 2)
        )
        assert logit == pytest.approx(
            sum(weights[i] * x for i, x in row_features) + interactions
        )


def test_gradient_matches_finite_differences(example):
    model, features = example
    true_labels = np.array([1, 0, 1])
    step = np.random.default_rng(1).normal(0, 1e-6, model.parameters.shape)

    def compute_loss(parameters):
        return np.logaddexp(
            0, QualityModel(parameters).forward(features)[0] * (1 - 2 * true_labels)
        ).mean()

    loss_delta = compute_loss(model.parameters + step) - compute_loss(
        model.parameters - step
    )
    assert loss_delta == pytest.approx(
        2 * (model.gradient(features, true_labels) * step).sum(), rel=1e-4
    )


def test_learns_nonlinear_interaction_between_word_and_metadata(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "SHARD_EXAMPLES", 100)
    texts = [
        f"{'ripe' if seed % 2 else 'sour'} {generate_text(seed, 2)}"
        for seed in range(400)
    ]
    docs = create_corpus(spark, texts, source=["shop", "shop", None, None])
    true_labels = {seed: seed % 2 ^ seed // 2 % 2 for seed in range(400)}
    model = fit_quality_model(
        docs,
        labels(spark, list(true_labels.items())[:300]),
        metadata=["source"],
        buckets=4096,
    )
    scores = column(score_quality(docs, model), "score")
    assert (
        np.mean([(scores[seed] > 0.5) == true_labels[seed] for seed in range(300, 400)])
        > 0.95
    )


def test_handles_dirty_rows_and_labels(spark):
    docs = create_dirty_corpus(spark)
    labels_df = labels(
        spark,
        [
            (0, 0),
            (5, 0),
            (9, 1),
            (21, 1),
            (21, 1),
            (30, 1),
            (22, 0),
            (22, 1),
            (23, None),
            (None, 0),
        ],
    )
    scored_df = score_quality(
        docs,
        fit_quality_model(docs, labels_df, metadata=["source", "label"], buckets=1024),
    )
    assert collect_sorted_tuples(scored_df, "doc_id", "text") == collect_sorted_tuples(
        docs, "doc_id", "text"
    )
    scores = column(scored_df, "score")
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] < 0.3 < scores[30]


def test_scores_default_to_one_half_without_training_data(spark):
    model = fit_quality_model(create_corpus(spark, []), labels(spark, []))
    assert collect_sorted_tuples(
        score_quality(create_corpus(spark, ["kalo", None]), model), "score"
    ) == [(0.5,), (0.5,)]
    assert score_quality(create_corpus(spark, []), model).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, medium_data):
    true_labels = column(LABELS.read(spark, medium_data), "quality")
    rows = quality_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9
