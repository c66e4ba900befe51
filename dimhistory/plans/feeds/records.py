"""Record-level jobs on the credit feed, including superseded records.

The feed can be heavily skewed toward a single actor, so window functions only run over an actor's
raw rows when that actor is known not to be a hot key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.measures import mean_from_total, to_scaled_measure
from dimhistory.models import (
    ACTOR_HISTORY,
    ACTOR_MODEL,
    CREDIT_FEED,
    FIRST_YEAR,
    LAST_YEAR,
)
from dimhistory.operators.feeds import get_current_facts, dedupe_records
from dimhistory.operators.intervals import join_as_of
from dimhistory.operators.periods import running_window
from dimhistory.operators.sequences import summarize_runs
from dimhistory.operators.skew import find_hot_keys, salted_join
from dimhistory.plans.actors.versions import build_versions_from_credits
from dimhistory.sources.inputs import ACTOR_FILMS


def record_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the actor's running record count, vote total and mean rating to every record.

    Totals are cumulative through the end of the record's year. They are computed once per actor and
    year, then joined back to the records.
    """
    keys = ["actorid", "year"]
    feed = ACTOR_FILMS.read(spark, data_dir).filter(
        "actorid IS NOT NULL AND year IS NOT NULL"
    )
    records = dedupe_records(feed, CREDIT_FEED, *keys, "votes", "rating")

    scaled_rating = to_scaled_measure(F.col("rating"), ACTOR_MODEL.decimals)
    yearly_totals = records.groupBy(*keys).agg(
        F.count("*").alias("records"),
        F.sum("votes").alias("votes"),
        F.sum(scaled_rating).alias("total"),
        F.count(scaled_rating).alias("rated"),
    )
    window = running_window(["actorid"], "year")
    running_totals = yearly_totals.select(
        *keys,
        F.sum("records").over(window).alias("records_so_far"),
        F.sum("votes").over(window).alias("votes_so_far"),
        mean_from_total(
            F.sum("total").over(window),
            F.sum("rated").over(window),
            ACTOR_MODEL.decimals,
        ).alias("mean_rating"),
    )
    return salted_join(
        records.select("record_id", *keys),
        running_totals,
        keys,
        find_hot_keys(feed, keys),
    )


def records_with_actor_version(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR
) -> DataFrame:
    """Join each record to its actor's class and activity as of the year before the release.

    Using the prior year excludes the film's own effect on those attributes. The version columns are
    null when no version matches, such as for a debut or an incomplete record.
    """
    feed = ACTOR_FILMS.read(spark, data_dir)
    versions = build_versions_from_credits(
        get_current_facts(feed, CREDIT_FEED, ["rating"]), first_year, last_year
    )
    return join_as_of(
        dedupe_records(feed, CREDIT_FEED, "actorid", "year"),
        versions.drop("current_year"),
        ACTOR_HISTORY,
        F.col("year") - 1,
        find_hot_keys(feed, ["actorid"]),
    )


def credit_rating_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each credit's rating, using record IDs instead of periods.

    A change in votes alone does not create a version; ``votes`` comes from the version's first record.
    """
    feed = ACTOR_FILMS.read(spark, data_dir).filter(
        "actorid IS NOT NULL AND filmid IS NOT NULL"
    )
    return _build_record_versions(
        feed, ["actorid", "filmid"], tracked=["rating"], carried=["votes"]
    )


def actor_name_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of credited names for each actor ID, with each version's record ID range."""
    feed = ACTOR_FILMS.read(spark, data_dir).filter(
        "actorid IS NOT NULL AND actor IS NOT NULL"
    )
    return _build_record_versions(feed, ["actorid"], tracked=["actor"], carried=[])


def _build_record_versions(
    feed: DataFrame, keys: list[str], tracked: list[str], carried: list[str]
) -> DataFrame:
    records = dedupe_records(feed, CREDIT_FEED, *keys, *tracked, *carried)
    return summarize_runs(
        records, keys, "record_id", tracked, find_hot_keys(feed, keys)
    ).select(
        *keys,
        F.col("run_no").alias("version_no"),
        *tracked,
        *carried,
        "first_record_id",
        "last_record_id",
        F.col("run_rows").alias("record_count"),
    )
