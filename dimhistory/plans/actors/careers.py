"""Actor career metrics, computed directly from film credits without building film arrays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.models import ACTOR_MODEL, CREDIT_FEED, FIRST_YEAR, LAST_YEAR
from dimhistory.operators.feeds import get_current_facts
from dimhistory.operators.periods import (
    activity_flag,
    global_running_window,
    densify_periods,
    last_period,
    period_series,
    periods_since_active,
    running_window,
)
from dimhistory.operators.sequences import add_row_number_per_key
from dimhistory.operators.skew import find_hot_keys
from dimhistory.plans.facts import read_film_credits
from dimhistory.sources.inputs import ACTOR_FILMS


def actor_year_spine(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR
) -> DataFrame:
    """Count each actor's films per year from their debut onward, filling inactive years with 0."""
    spine = densify_periods(
        _get_active_years(spark, data_dir),
        ["actorid"],
        "year",
        start=first_year,
        end=last_year,
    )
    film_count = F.when(activity_flag("year"), F.col("film_count")).otherwise(0)
    return spine.select("actorid", "year", "first_year", film_count.alias("film_count"))


def actor_idle_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the years since each actor's last film, from their debut through the last year with any credit.

    ``is_active`` refers to the row's year and ``lagged_active`` to the previous year.
    """
    active_years = (
        read_film_credits(spark, data_dir).select("actorid", "year").distinct()
    )
    return densify_periods(
        active_years, ["actorid"], "year", end=last_period(active_years, "year")
    ).select(
        "actorid",
        "year",
        periods_since_active("year").alias("years_idle"),
        activity_flag("year").alias("is_active"),
        activity_flag("year", lagged=True).alias("lagged_active"),
    )


def actor_history_elements(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    year: int = LAST_YEAR
) -> DataFrame:
    """Return each actor's film history as of ``year``, one row per film, numbered by year and film ID."""
    feed = ACTOR_FILMS.read(spark, data_dir)
    credits = get_current_facts(feed, CREDIT_FEED, ACTOR_MODEL.payload).filter(
        F.col("year").between(first_year, year)
    )
    numbered = add_row_number_per_key(
        credits,
        ["actorid"],
        ["year", "filmid"],
        "ordinal",
        find_hot_keys(feed, ["actorid"]),
    )
    return numbered.select(
        "actorid", F.col("ordinal").cast("int"), *ACTOR_MODEL.payload
    )


def actor_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute the share of each debut-year cohort that is active in each year from its debut onward."""
    cohorts = (
        _get_active_years(spark, data_dir)
        .groupBy("first_year", "year")
        .agg(F.count("*").alias("actors"))
    )
    # Every actor is active in their debut year, so the first year's count is the cohort size.
    with_size = cohorts.withColumn(
        "cohort_size", F.first("actors").over(running_window(["first_year"], "year"))
    )
    active_actors = F.when(activity_flag("year"), F.col("actors")).otherwise(0)
    return densify_periods(
        with_size, ["first_year"], "year", start=first_year, end=last_year
    ).select(
        "first_year",
        "year",
        "cohort_size",
        active_actors.alias("active_actors"),
        (active_actors / F.col("cohort_size")).alias("active_share"),
    )


def history_growth_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR
) -> DataFrame:
    """Forecast the size of ``actors`` for backfill capacity planning.

    For each yearly snapshot, returns the row count, history element count, maximum history length and
    cumulative number of elements stored in the table, which grows quadratically with the number of years.
    """
    film_count = F.when(F.col("year") >= first_year, F.col("film_count")).otherwise(0)
    actor_years = _get_active_years(spark, data_dir).select(
        F.greatest("year", F.lit(first_year)).alias("year"),
        (F.col("year") == F.col("first_year")).alias("debut"),
        film_count.alias("films"),
        F.sum(film_count).over(running_window(["actorid"], "year")).alias("length"),
    )
    yearly_stats = (
        actor_years.filter(F.col("year") <= last_year)
        .unionByName(
            period_series(spark, "year", first_year, last_year),
            allowMissingColumns=True,
        )
        .groupBy("year")
        .agg(
            F.count_if("debut").alias("debuts"),
            F.sum("films").alias("films"),
            F.max("length").alias("length"),
        )
        .fillna(0)
    )
    window = global_running_window("year")
    return yearly_stats.select(
        "year",
        F.sum("debuts").over(window).alias("snapshot_rows"),
        F.sum("films").over(window).alias("history_elements"),
        F.max("length").over(window).alias("longest_history"),
    ).withColumn("stored_elements", F.sum("history_elements").over(window))


def _get_active_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per actor and year with credits, with ``film_count`` and the actor's ``first_year``."""
    film_counts = (
        read_film_credits(spark, data_dir)
        .groupBy("actorid", "year")
        .agg(F.count("*").alias("film_count"))
    )
    return film_counts.withColumn(
        "first_year", F.min("year").over(running_window(["actorid"], "year"))
    )
