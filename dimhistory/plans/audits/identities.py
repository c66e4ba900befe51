"""Detect actor ids and names that do not map one-to-one, which would corrupt any history keyed by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import materialize
from dimhistory.operators.components import find_connected_components
from dimhistory.operators.skew import find_hot_keys, salted_join
from dimhistory.sources.inputs import ACTOR_FILMS


def actor_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (id, name) pairs where the id has multiple names or the name has multiple ids."""
    feed = ACTOR_FILMS.read(spark, data_dir).filter(
        "actorid IS NOT NULL AND actor IS NOT NULL"
    )
    pairs = materialize(
        feed.groupBy("actorid", "actor").agg(
            F.count_distinct("record_id").alias("record_count")
        )
    )

    pairs_with_counts = pairs
    for key_col, count_col in (("actorid", "names_of_id"), ("actor", "ids_of_name")):
        conflicts = (
            pairs.groupBy(key_col)
            .agg(F.count("*").alias(count_col))
            .filter(F.col(count_col) > 1)
        )
        pairs_with_counts = salted_join(
            pairs_with_counts,
            conflicts,
            [key_col],
            find_hot_keys(pairs, [key_col]),
            "left",
        )
    return (
        pairs_with_counts.dropna(how="all", subset=["names_of_id", "ids_of_name"])
        .fillna(1, subset=["names_of_id", "ids_of_name"])
        .select("actorid", "actor", "names_of_id", "ids_of_name", "record_count")
    )


def actor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group actor ids linked by shared names or renames into connected components for entity resolution."""
    return find_connected_components(
        ACTOR_FILMS.read(spark, data_dir), "actorid", "actor"
    )
