"""Spark ML models trained on player histories.

To avoid data leakage, a fact's features cover the player's career only through that season, and training
uses no facts after ``train_through``. Predictions for that season and later are therefore out of sample.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import materialize
from dimhistory.functions.measures import classify_tiers, finite_or_null
from dimhistory.models import SCORING_CLASSES
from dimhistory.operators.periods import running_window, entity_window
from dimhistory.plans.facts import season_facts

MEASURES = ("pts", "reb", "ast")
ACTIVITY_FEATURES = ("points", "games", "tenure")
POINTS_FEATURES = (
    "points",
    "points_before",
    "games",
    "tenure",
    "career_pts",
    "career_reb",
    "career_ast",
    "career_gp",
    # These terms let the model down-weight the career mean when it covers few seasons and as the player ages.
    "1 / seasons",
    "career_pts / seasons",
    "career_pts * tenure",
)
RIDGE_PENALTY = 1e-4


def player_activity_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_through: int = 2018,
    predict_through: int = 2021,
) -> DataFrame:
    """Predict the probability that a player plays next season, using logistic regression.

    Returns one row per fact from ``train_through`` through ``predict_through``, with the actual outcome.
    Seasons followed by a cancelled season are excluded from training because all their labels are negative.
    """
    dataset = _build_career_dataset(
        spark, data_dir, predict_through, ACTIVITY_FEATURES, ["played_next"]
    )
    observed_seasons = set(
        dataset.filter(F.col("season") <= train_through)
        .agg(F.collect_set("season"))
        .first()[0]
    )
    scoring_df = dataset.filter(F.col("season") >= train_through)

    if train_seasons := [
        season for season in observed_seasons if season + 1 in observed_seasons
    ]:
        train_df = dataset.filter(F.col("season").isin(train_seasons)).withColumn(
            "label", F.col("played_next").cast("double")
        )
        model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4).fit(train_df)
        scoring_df = model.transform(scoring_df).withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
    else:
        scoring_df = scoring_df.withColumn("probability", F.lit(0.5))
    return scoring_df.select("player_name", "season", "played_next", "probability")


def player_points_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train_through: int = 2018,
    predict_through: int = 2021,
) -> DataFrame:
    """Forecast a player's next-season points and scoring class, using ridge regression.

    Returns one row per fact with non-null points from ``train_through`` through ``predict_through``, with
    the actual outcome. Forecasts are clipped between 0 and the maximum training label. Without training
    data, the forecast falls back to the current season's points.
    """
    dataset = _build_career_dataset(
        spark, data_dir, predict_through, POINTS_FEATURES, ["pts", "next_pts"]
    ).filter("pts IS NOT NULL")
    labelled_df = dataset.withColumn("label", finite_or_null(F.col("next_pts")))
    train_df = labelled_df.filter(
        (F.col("season") < train_through) & F.col("label").isNotNull()
    )
    scoring_df = dataset.filter(F.col("season") >= train_through)

    max_points = train_df.agg(F.max("label")).first()[0]
    if max_points is None:
        forecast = finite_or_null(F.col("pts"))
    else:
        scoring_df = (
            LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
            .fit(train_df)
            .transform(scoring_df)
        )
        forecast = F.least("prediction", F.lit(max_points))
    predicted_pts = F.greatest(forecast, F.lit(0.0))
    return scoring_df.select(
        "player_name",
        "season",
        "pts",
        "next_pts",
        predicted_pts.alias("predicted_pts"),
        classify_tiers(predicted_pts, SCORING_CLASSES).alias("predicted_class"),
    )


def player_career_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster players by their career mean points, rebounds and assists, using k-means.

    Each feature is scaled to unit standard deviation so that points do not dominate the distance.
    Players missing any of the three are excluded.
    """
    mean_cols = [f"mean_{name}" for name in MEASURES]
    mean_exprs = (
        F.avg(finite_or_null(F.col(name))).alias(mean_col)
        for name, mean_col in zip(MEASURES, mean_cols)
    )
    players = materialize(
        season_facts(spark, data_dir, *MEASURES)
        .groupBy("player_name")
        .agg(*mean_exprs)
        .dropna()
    )

    stddevs = players.agg(*(F.stddev_pop(name) for name in mean_cols)).first()
    scaled_features = [
        F.col(name) / stddev for name, stddev in zip(mean_cols, stddevs) if stddev
    ]
    if not scaled_features:
        return players.withColumn("cluster_no", F.lit(0))
    features_df = players.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=clusters, seed=seed, tol=0.005, maxIter=100, predictionCol="cluster_no"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _build_career_dataset(
    spark: SparkSession,
    data_dir: str,
    last_season: int,
    features: Sequence[str],
    outcome_cols: Sequence[str],
) -> DataFrame:
    """Build a ``features`` vector for each fact through ``last_season``. Materialized because training scans it repeatedly."""
    enriched_facts = season_facts(spark, data_dir, *MEASURES, "gp").withColumns(
        _build_career_features() | _build_next_season_labels()
    )
    feature_array = F.array(
        *(F.expr(feature).cast("double") for feature in features)
    ).alias("features")
    dataset = enriched_facts.filter(F.col("season") <= last_season).select(
        "player_name", "season", *outcome_cols, feature_array
    )
    return materialize(dataset).withColumn(
        "features", array_to_vector(F.col("features"))
    )


def _build_career_features() -> dict[str, Column]:
    """Build non-null features as of the end of each season, imputing missing stats with the career mean."""
    career_window = running_window(["player_name"], "season")
    career_means = {
        f"career_{name}": F.zeroifnull(
            F.avg(finite_or_null(F.col(name))).over(career_window)
        )
        for name in (*MEASURES, "gp")
    }
    points = F.coalesce(finite_or_null(F.col("pts")), career_means["career_pts"])
    return {
        **career_means,
        "points": points,
        "points_before": F.coalesce(
            F.lag(finite_or_null(F.col("pts"))).over(
                entity_window(["player_name"], "season")
            ),
            points,
        ),
        "games": F.coalesce("gp", career_means["career_gp"]),
        "tenure": F.col("season") - F.min("season").over(career_window),
        "seasons": F.count("*").over(career_window),
    }


def _build_next_season_labels() -> dict[str, Column]:
    window = entity_window(["player_name"], "season")
    played_next = F.lead("season").over(window).eqNullSafe(F.col("season") + 1)
    return {
        "played_next": played_next,
        "next_pts": F.when(played_next, F.lead("pts").over(window)),
    }
