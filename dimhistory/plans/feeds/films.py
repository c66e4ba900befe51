"""Build a star schema from the flat credit feed: a film dimension with surrogate keys and an actor-film bridge."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import Folder, materialize, open_warehouse
from dimhistory.models import CREDIT_FEED, CREDITS, FIRST_LOAD_AT
from dimhistory.operators.constraints import Constraints
from dimhistory.operators.feeds import get_current_facts, recorded_before
from dimhistory.operators.sequences import add_global_row_number
from dimhistory.operators.skew import lookup_join
from dimhistory.plans.facts import read_for_load
from dimhistory.sources.inputs import ACTOR_FILMS
from dimhistory.sources.table import Table
from dimhistory.specs import TableSpec

FILM_ATTRIBUTES = ("film", "year", "votes", "rating")

FILMS = TableSpec(
    "films",
    {
        "film_key": "bigint",
        **{name: CREDITS.columns[name] for name in ("filmid", *FILM_ATTRIBUTES)},
        "cast_size": "bigint",
        "disagreeing_credits": "bigint",
        "added_in_load": "int",
    },
    key=("filmid",),
)
BRIDGE = TableSpec(
    "actor_film_bridge",
    {"actorid": "string", "film_key": "bigint"},
    key=("actorid", "film_key"),
)


def film_dimension_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_load_at: str = FIRST_LOAD_AT,
) -> DataFrame:
    """Refresh the ``films`` dimension and ``actor_film_bridge`` from the credit feed, and return the dimension.

    Each film takes its attributes from its latest credit and has a stable ``film_key``. If the tables do not
    exist, they are first initialized from the rows recorded before ``first_load_at``.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    feed = read_for_load(warehouse_dir, data_dir, ACTOR_FILMS, CREDIT_FEED)
    films_table = Table(warehouse_dir, FILMS)
    if not films_table.exists():
        load_films(
            warehouse_dir, feed.filter(recorded_before(CREDIT_FEED, first_load_at))
        )
    load_films(warehouse_dir, feed)
    return films_table.read()


def load_films(warehouse_dir: Folder, feed: DataFrame) -> None:
    """Upsert films (SCD Type 1), assign keys to new ones and rebuild the bridge. Unchanged tables are not rewritten."""
    films_table = Table(warehouse_dir, FILMS)
    bridge_table = Table(warehouse_dir, BRIDGE)
    credits = materialize(get_current_facts(feed, CREDIT_FEED, FILM_ATTRIBUTES))
    load_number = films_table.recall("loads", 0) + 1
    dimension = _assign_surrogate_keys(
        _aggregate_films(credits), films_table.read(), load_number
    )
    if not films_table.holds(dimension):
        Constraints(replace(FILMS, key=("film_key",))).require_valid(dimension)
        films_table.replace(dimension, loads=load_number)

    # A credit with no matching film gets a null film_key, which makes the bridge write fail validation.
    film_keys = films_table.read().select("filmid", "film_key")
    bridge_df = lookup_join(
        credits.select(*CREDIT_FEED.keys), film_keys, ["filmid"], "left"
    )
    if not bridge_table.holds(bridge_df):
        bridge_table.replace(bridge_df)


def _aggregate_films(credits: DataFrame) -> DataFrame:
    """Aggregate credits per film. Pre-aggregating by attributes avoids a join back to the credits for any cast size."""
    variant_counts = credits.groupBy("filmid", *FILM_ATTRIBUTES).agg(
        F.count("*").alias("credits"), F.max("record_id").alias("newest")
    )
    films = variant_counts.groupBy("filmid").agg(
        F.max_by(F.struct(*FILM_ATTRIBUTES, "credits"), "newest").alias("chosen"),
        F.sum("credits").alias("cast_size"),
    )
    conflict_count = (F.col("cast_size") - F.col("chosen.credits")).alias(
        "disagreeing_credits"
    )
    return films.select(
        "filmid",
        *(f"chosen.{name}" for name in FILM_ATTRIBUTES),
        "cast_size",
        conflict_count,
    )


def _assign_surrogate_keys(
    incoming_films: DataFrame, existing_films: DataFrame, load_number: int
) -> DataFrame:
    """Assign new films sequential keys above the current maximum. Existing films keep theirs, even if absent from the feed."""
    joined = materialize(
        incoming_films.join(
            existing_films.select("filmid", "film_key", "added_in_load"),
            "filmid",
            "left",
        )
    )
    max_key = existing_films.agg(F.zeroifnull(F.max("film_key"))).first()[0]
    new_films = add_global_row_number(
        joined.filter(F.col("film_key").isNull()), ["filmid"], "number"
    )
    new_films = new_films.withColumns(
        {"film_key": F.col("number") + max_key, "added_in_load": F.lit(load_number)}
    ).drop("number")
    missing_films = existing_films.join(joined, "filmid", "left_anti")
    missing_films = missing_films.withColumns(
        {"cast_size": F.lit(0), "disagreeing_credits": F.lit(0)}
    )
    return (
        joined.filter(F.col("film_key").isNotNull())
        .unionByName(new_films)
        .unionByName(missing_films)
    )
