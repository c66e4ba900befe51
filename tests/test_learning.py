"""The models outperform naive baselines on held-out seasons and do not leak future data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimhistory.plans.facts import season_facts
from dimhistory.plans.players import (
    player_activity_model,
    player_career_clusters,
    player_points_forecast,
)
from dimhistory.sources.inputs import PLAYER_SEASONS
from tests.datasets import write_tables
from tests.support import assert_same_rows, collect_sorted_tuples


def collect_points_by_player_season(
    spark, data_dir
) -> dict[tuple[str, int], float | None]:
    facts = collect_sorted_tuples(
        season_facts(spark, data_dir, "pts"), "player_name", "season", "pts"
    )
    return {(name, season): pts for name, season, pts in facts}


def test_activity_model_outperforms_base_rate(spark, medium_data):
    facts = collect_points_by_player_season(spark, medium_data)
    base_rate = np.mean(
        [(name, season + 1) in facts for name, season in facts if season <= 2017]
    )
    result = player_activity_model(spark, medium_data).toPandas()
    brier_score = ((result.probability - result.played_next) ** 2).mean()
    assert brier_score < 0.93 * ((base_rate - result.played_next) ** 2).mean()


def test_points_forecast_outperforms_persistence_baseline(spark, medium_data):
    result = player_points_forecast(spark, medium_data).toPandas().dropna()
    assert ((result.predicted_pts - result.next_pts) ** 2).mean() < 0.8 * (
        (result.pts - result.next_pts) ** 2
    ).mean()


def test_clusters_are_compact_and_converged(spark, medium_data):
    result = player_career_clusters(spark, medium_data).toPandas()
    features = result[["mean_pts", "mean_reb", "mean_ast"]].to_numpy()
    features, labels = features / features.std(axis=0), result.cluster_no.to_numpy()
    assert set(labels) == {0, 1, 2, 3}

    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.97
    assert ((features - centroids[labels]) ** 2).sum() < 0.35 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("job", "column"),
    [(player_activity_model, "probability"), (player_points_forecast, "predicted_pts")],
)
def test_future_seasons_do_not_leak_into_predictions(
    spark, small_data, tmp_path, job, column
):
    PLAYER_SEASONS.read(spark, small_data).where("season <= 2018").write.parquet(
        f"{tmp_path}/player_seasons.parquet"
    )
    full_predictions, cutoff_predictions = (
        dict(
            collect_sorted_tuples(
                job(spark, input_dir).where("season = 2018"), "player_name", column
            )
        )
        for input_dir in (small_data, str(tmp_path))
    )
    assert full_predictions and cutoff_predictions == pytest.approx(
        full_predictions, abs=1e-6
    )


def test_predictions_are_complete_and_in_range_on_edge_case_data(spark, awkward_data):
    facts = collect_points_by_player_season(spark, awkward_data)
    scored_keys = [(name, season) for name, season in facts if 2018 <= season <= 2021]

    activity_df = player_activity_model(spark, awkward_data)
    assert_same_rows(
        activity_df.withColumn("probability", F.col("probability").between(0, 1)),
        [
            (name, season, (name, season + 1) in facts, True)
            for name, season in scored_keys
        ],
    )
    forecast_df = player_points_forecast(spark, awkward_data).drop("predicted_class")
    assert_same_rows(
        forecast_df.withColumn("predicted_pts", F.col("predicted_pts").between(0, 100)),
        [
            (*key, facts[key], facts.get((key[0], key[1] + 1)), True)
            for key in scored_keys
            if facts[key] is not None
        ],
    )


@pytest.mark.parametrize(
    "seasons", [[], [2019], [2017, 2018], [2015, 2016, 2017, 2018]]
)
def test_models_handle_empty_or_minimal_training_data(spark, tmp_path, seasons):
    player_stats = {"player_name": "Ana", "gp": 1, "pts": 12.0, "reb": 1.0, "ast": 1.0}
    data_dir = write_tables(
        tmp_path,
        player_seasons=[
            {"record_id": season, "season": season, **player_stats}
            for season in seasons
        ],
    )
    expected_count = min(len(seasons), 1)
    assert (
        collect_sorted_tuples(
            player_activity_model(spark, data_dir), "probability BETWEEN 0 AND 1"
        )
        == [(True,)] * expected_count
    )
    forecast_df = player_points_forecast(spark, data_dir)
    assert (
        collect_sorted_tuples(forecast_df, "predicted_pts", "predicted_class")
        == [(12, "average")] * expected_count
    )
    assert (
        collect_sorted_tuples(player_career_clusters(spark, data_dir), "cluster_no")
        == [(0,)] * expected_count
    )
