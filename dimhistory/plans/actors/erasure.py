"""Process erasure requests by deleting actors from warehouse tables."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import Folder, materialize, open_warehouse
from dimhistory.operators.skew import lookup_join
from dimhistory.plans.erased import record_erased_actors
from dimhistory.session import run_concurrently
from dimhistory.sources.inputs import (
    ACTOR_AGENCY_VERSIONS,
    ACTOR_FILMS,
    ACTOR_SNAPSHOTS,
    ACTOR_VERSIONS,
    ERASURE_REQUESTS,
    InputTable,
)
from dimhistory.sources.table import Table
from dimhistory.specs import TableSpec

log = logging.getLogger(__name__)

# Input tables copied to the warehouse as is, each with its partition column.
ERASED_TABLES = (
    (ACTOR_FILMS, "year"),
    (ACTOR_SNAPSHOTS, "current_year"),
    (ACTOR_VERSIONS, "start_year"),
    (ACTOR_AGENCY_VERSIONS, "start_year"),
)


def actor_erasure(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Delete the actors in ``erasure_requests`` from the facts, the snapshots and both SCD2 tables.

    The warehouse keeps a copy of each of these four tables. The actors are also deleted from its other tables
    with an ``actorid``, and are recorded so that later loads exclude them. Streaming tables are not covered.

    Only partitions containing a requested actor are rewritten, plus, in a backfilled ``actors``, those that
    share files with replaced rows. Superseded files written by this run are deleted. Files from earlier runs
    are never deleted by the library: they are logged, and ``Table.unused_folders`` lists them.
    Returns the erased and remaining counts for each period of the four copies.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    erasure_keys = materialize(
        ERASURE_REQUESTS.read(spark, data_dir).select("actorid").dropna().distinct()
    )

    def erase_from_copy(source: InputTable, period_col: str) -> DataFrame:
        table = Table(
            warehouse_dir,
            TableSpec(source.name, source.columns, partition_by=period_col),
        )
        if not table.exists():
            table.replace(source.read(spark, data_dir).hint("rebalance", period_col))
        erased = erase_keys(table, erasure_keys)
        remaining = table.read().groupBy(F.col(period_col).alias("left_in"))
        remaining = remaining.agg(
            F.count("*").alias("rows"), F.count_distinct("actorid").alias("actors")
        )
        return erased.join(
            remaining, F.col("period").eqNullSafe(F.col("left_in")), "left"
        ).select(
            F.lit(source.name).alias("table_name"),
            "period",
            "rows_erased",
            F.zeroifnull("rows").alias("rows_left"),
            F.zeroifnull("actors").alias("actors_left"),
            (F.col("rows_erased") > 0).alias("rewritten"),
        )

    record_erased_actors(warehouse_dir, erasure_keys)
    for table in _find_other_actor_tables(warehouse_dir):
        erase_keys(table, erasure_keys)
    return reduce(
        DataFrame.union, run_concurrently(spark, erase_from_copy, ERASED_TABLES)
    )


def erase_keys(table: Table, erasure_keys: DataFrame) -> DataFrame:
    """Delete the rows that match the materialized ``erasure_keys``.

    Returns ``rows_erased`` per ``period``. The period is null for an unpartitioned table.
    """
    keys = erasure_keys.columns
    partition_col = table.spec.partition_by
    period = (F.col(partition_col) if partition_col else F.lit(None).cast("int")).alias(
        "period"
    )
    counts = lookup_join(
        table.read().groupBy(period, *keys).count(),
        erasure_keys.withColumn("hit", F.lit(1)),
        keys,
        "left",
    )
    erased = materialize(
        counts.groupBy("period").agg(
            F.sum(F.expr("count * zeroifnull(hit)")).alias("rows_erased")
        )
    )
    if periods := table.with_shared_files(
        row.period for row in erased.filter("rows_erased > 0").collect()
    ):
        table.replace_partitions(
            lookup_join(table.read(periods), erasure_keys, keys, "left_anti"), periods
        )
    table.remove_own_replaced_folders()
    if stale_folders := [
        path
        for path in table.unused_folders()
        if Folder(erasure_keys.sparkSession, path).size()
    ]:
        log.warning(
            "erased rows may remain in these folders of earlier runs, until they are removed: %s",
            stale_folders,
        )
    return erased


def _find_other_actor_tables(warehouse_dir: Folder) -> list[Table]:
    names = set(warehouse_dir.names()) - {source.name for source, _ in ERASED_TABLES}
    return [
        table
        for name in sorted(names)
        if "actorid" in (table := Table.open(warehouse_dir, name)).spec.columns
    ]
