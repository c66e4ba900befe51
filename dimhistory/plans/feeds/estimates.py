"""Approximate statistics from sketches, for sizing and tuning a model before it is built."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.models import CREDIT_FEED
from dimhistory.operators.feeds import is_complete
from dimhistory.operators.periods import global_running_window
from dimhistory.plans.facts import season_facts
from dimhistory.sources.inputs import ACTOR_FILMS

# HyperLogLog with 2**14 registers has a standard error of 0.8%. Low-cardinality sketches use far less memory.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}


def approx_actors_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active and cumulative distinct actor counts for each year.

    The cumulative count is the size of that year's snapshot. The raw feed is scanned once and aggregated
    into one sketch per year, so only the sketches are shuffled.
    """
    feed = ACTOR_FILMS.read(spark, data_dir).filter(
        "actorid IS NOT NULL AND year IS NOT NULL"
    )
    yearly_sketches = feed.groupBy("year").agg(
        F.count("*").alias("row_count"), _build_hll_sketch("actorid").alias("active")
    )
    return yearly_sketches.withColumn(
        "known", F.hll_union_agg("active").over(global_running_window("year"))
    ).select(
        "year",
        "row_count",
        _estimate_distinct_count("active").alias("active_actors"),
        _estimate_distinct_count("known").alias("known_actors"),
    )


def approx_long_histories(
    spark: SparkSession, data_dir: str, *, min_films: int = 100
) -> DataFrame:
    """Return the actors whose history arrays are estimated to hold at least ``min_films`` films."""
    feed = ACTOR_FILMS.read(spark, data_dir).filter(is_complete(CREDIT_FEED))
    actor_sketches = feed.groupBy("actorid").agg(
        _build_hll_sketch("filmid").alias("films"), F.count("*").alias("row_count")
    )
    return (
        actor_sketches.filter(F.col("row_count") >= min_films)
        .select(
            "actorid",
            _estimate_distinct_count("films").alias("film_count"),
            "row_count",
        )
        .filter(F.col("film_count") >= min_films)
    )


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate points-per-game quantiles by season, to show how selective the scoring classes are."""
    facts = season_facts(spark, data_dir, "pts").filter("pts IS NOT NULL")
    season_quantiles = facts.groupBy("season").agg(
        F.count("*").alias("players"),
        F.percentile_approx("pts", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return season_quantiles.select(
        "season",
        "players",
        *(F.col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES))
    )


def _build_hll_sketch(col_name: str) -> Column:
    """Build an HLL sketch of a string column. Values are hashed first because sketches ignore empty strings."""
    return F.hll_sketch_agg(F.xxhash64(col_name), HLL_LG_CONFIG_K)


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Estimate a sketch's distinct count. The self-union makes the estimate independent of row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))
