"""Connected components of ids that share values.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, and the number of
iterations is logarithmic in the length of the longest chain. Every edge points from a ``child`` to a
smaller ``parent``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.folders import materialize
from dimhistory.operators.skew import (
    HotKeys,
    find_hot_keys,
    get_min_hot_rows,
    salted_join,
)


def find_connected_components(df: DataFrame, id_col: str, link_col: str) -> DataFrame:
    """Cluster non-null ``id_col`` values connected, directly or transitively, by a non-null ``link_col`` value.

    Returns one row per id with ``cluster_id`` (the minimum id in its cluster) and ``cluster_size``.
    """
    pairs = materialize(
        df.filter(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("child"), link_col)
        .distinct()
    )
    linked = pairs.filter(F.col(link_col).isNotNull())

    # Linking each id to the minimum id with the same value connects a group without generating all pairs.
    min_ids = linked.groupBy(link_col).agg(
        F.min("child").alias("parent"), F.count("*").alias("_ids")
    )
    edges = salted_join(
        linked,
        min_ids.filter(F.col("_ids") > 1),
        [link_col],
        find_hot_keys(linked, [link_col]),
    )
    stars = contract_to_stars(
        edges.filter(F.col("child") != F.col("parent"))
        .select("child", "parent")
        .distinct()
    )

    sizes = stars.groupBy("parent").agg((F.count("*") + 1).alias("_size"))
    children = salted_join(stars, sizes, ["parent"], find_hot_keys(stars, ["parent"]))
    clustered = children.unionByName(sizes.withColumn("child", F.col("parent")))
    all_ids = pairs.select("child").distinct().join(clustered, "child", "left")
    return all_ids.select(
        F.col("child").alias(id_col),
        F.coalesce("parent", "child").alias("cluster_id"),
        F.coalesce("_size", F.lit(1)).alias("cluster_size"),
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract distinct (``child``, ``parent``) edges until each component is a star rooted at its minimum id."""
    while True:
        edges = materialize(edges)
        converged, max_degree = _check_convergence(edges)
        if converged:
            return edges
        is_skewed = max_degree > get_min_hot_rows(edges)
        hot_parents = find_hot_keys(edges, ["parent"]) if is_skewed else None
        hot_children = find_hot_keys(edges, ["child"]) if is_skewed else None
        edges = _small_star(_large_star(edges, hot_parents), hot_children)


def _check_convergence(edges: DataFrame) -> tuple[bool, int]:
    """Return whether every child has degree 1, and the maximum degree of any id."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    unconverged_count, max_degree = degrees.agg(
        F.count_if((F.col("is_child") == 1) & (F.col("degree") > 1)), F.max("degree")
    ).first()
    return unconverged_count == 0, max_degree or 0


def _large_star(edges: DataFrame, hot: HotKeys | None) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if there is one."""
    min_parents = (
        edges.groupBy("child")
        .agg(F.min("parent").alias("_least"))
        .withColumnRenamed("child", "parent")
    )
    joined = salted_join(edges, min_parents, ["parent"], hot, "left")
    return joined.select("child", F.coalesce("_least", "parent").alias("parent"))


def _small_star(edges: DataFrame, hot: HotKeys | None) -> DataFrame:
    """Link each child and all its other parents to its minimum parent."""
    joined = salted_join(
        edges,
        edges.groupBy("child").agg(F.min("parent").alias("_least")),
        ["child"],
        hot,
    )
    new_child = F.when(F.col("parent") == F.col("_least"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined.select(
        new_child.alias("child"), F.col("_least").alias("parent")
    ).distinct()
