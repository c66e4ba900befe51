"""Build and load ``actors``, the cumulative table with one row per actor id and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import Folder, open_warehouse
from dimhistory.functions.arrays import join_with_commas, first_element, last_element
from dimhistory.models import ACTOR_MODEL, ACTORS, CREDIT_FEED, FIRST_YEAR, LAST_YEAR
from dimhistory.operators.cumulative_events import (
    cumulative_window_backfill,
    cumulative_window_step,
    backfill_hot_keys,
)
from dimhistory.operators.feeds import get_current_facts
from dimhistory.operators.history import clean_history
from dimhistory.operators.skew import repartition_by_key, find_hot_keys
from dimhistory.plans.facts import read_for_load
from dimhistory.plans.loader import SnapshotLoader
from dimhistory.plans.tables import open_actors, read_actors
from dimhistory.sources.inputs import ACTOR_FILMS
from dimhistory.sources.table import EntityClusteredLayout, Table

# Optional table property of ``actors``: films before this year are excluded from the history.
HISTORY_FROM = "history_from"

# Number of backfilled years stored in the same files. The latest year is stored separately, as the next load reads it.
YEARS_PER_BUCKET = 10


def build_snapshots_from_feed(
    feed: DataFrame, first_year: int | None, last_year: int
) -> DataFrame:
    """Build all yearly snapshots. All steps share one shuffle, except for hot keys, which are pre-aggregated."""

    def get_credits(records: DataFrame) -> DataFrame:
        return get_current_facts(records, CREDIT_FEED, ACTOR_MODEL.fact_columns)

    hot_keys = find_hot_keys(feed, ACTOR_MODEL.keys)
    year_range = {"start": first_year, "end": last_year}
    non_skewed = repartition_by_key(
        feed if hot_keys is None else feed.filter(~hot_keys.is_hot),
        ACTOR_MODEL.keys,
        feed.count(),
    )
    snapshots = cumulative_window_backfill(
        get_credits(non_skewed), ACTOR_MODEL, **year_range
    )
    if hot_keys is None:
        return snapshots
    return snapshots.unionByName(
        backfill_hot_keys(
            get_credits(feed.filter(hot_keys.is_hot)), ACTOR_MODEL, **year_range
        )
    )


def write_actors(
    warehouse_dir: Folder, feed: DataFrame, first_year: int, last_year: int
) -> Table:
    actors = Table(warehouse_dir, ACTORS)
    layout = EntityClusteredLayout(YEARS_PER_BUCKET, last_year)
    actors.replace(
        build_snapshots_from_feed(feed, first_year, last_year),
        layout=layout,
        **{HISTORY_FROM: first_year},
    )
    return actors


def rebuild_actors(
    warehouse_dir: Folder, data_dir: str, first_year: int, last_year: int
) -> Table:
    """Create or replace ``actors`` from the feed, quarantining incomplete rows."""
    return write_actors(
        warehouse_dir,
        read_for_load(warehouse_dir, data_dir, ACTOR_FILMS, CREDIT_FEED),
        first_year,
        last_year,
    )


def create_actor_loader(warehouse_dir: Folder, data_dir: str) -> SnapshotLoader:
    actors = open_actors(warehouse_dir, data_dir)
    feed = read_for_load(warehouse_dir, data_dir, ACTOR_FILMS, CREDIT_FEED)
    return SnapshotLoader(
        actors, feed, CREDIT_FEED, ACTOR_MODEL, cumulative_window_step
    )


def actors_cumulative_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Overwrite ``actors`` with snapshots for all years: films to date, average rating, class and activity.

    Films before ``first_year`` add the actor to the table but are excluded from the film history. Returns
    every stored snapshot, with its film array summarized as a count and the first and last film.
    """
    return _summarize_snapshots(
        rebuild_actors(
            open_warehouse(spark, warehouse), data_dir, first_year, last_year
        ).read()
    )


def actors_next_year_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Incrementally load one year into ``actors``, reading only the previous year's snapshot.

    A missing table is initialized from ``actor_snapshots``. ``year`` defaults to the year after the last
    stored one, or else the first year with a credit. Passing a stored year reloads it.
    Returns the loaded year's snapshot.
    """
    loader = create_actor_loader(open_warehouse(spark, warehouse), data_dir)
    loaded_year = loader.load(year)
    return _summarize_snapshots(loader.table.read([loaded_year])).drop("first_filmid")


def film_history_cleanup(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Remove nulls and duplicates from the film arrays in ``actors`` and sort them.

    A missing table is initialized with a cleaned copy of ``actor_snapshots``. Returns the counts of
    dropped elements and the remaining film ids for each snapshot.
    """
    actors = Table(open_warehouse(spark, warehouse), ACTORS.with_any_labels())
    cleaned = clean_history(
        read_actors(spark, data_dir, warehouse), "films", ["year", "filmid"]
    )
    if actors.exists():
        actors.replace_partitions(cleaned, actors.partitions())
    else:
        actors.copy_from(cleaned)
    return cleaned.select(
        *ACTORS.key,
        "null_elements",
        "repeated_elements",
        F.array_size("films.filmid").alias("film_count"),
        join_with_commas(F.col("films.filmid")).alias("filmids"),
    )


def _summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    film_ids = F.col("films.filmid")
    return snapshots.select(
        "actor",
        *ACTORS.key,
        F.array_size(film_ids).alias("film_count"),
        first_element(film_ids).alias("first_filmid"),
        last_element(film_ids).alias("last_filmid"),
        "avg_rating",
        "quality_class",
        "is_active",
    )
