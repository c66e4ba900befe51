"""Exports of the actor history for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import Folder, open_warehouse
from dimhistory.models import ACTOR_HISTORY
from dimhistory.operators.intervals import repair_intervals
from dimhistory.operators.periods import last_period, entity_window, unbounded_window
from dimhistory.operators.sequences import add_global_row_number
from dimhistory.plans.tables import read_actor_history
from dimhistory.sources.inputs import ACTOR_VERSIONS
from dimhistory.sources.table import Table
from dimhistory.specs import TableSpec

LISTING = TableSpec(
    "actors_scd_listing", {"row_no": "bigint", **ACTOR_VERSIONS.columns}
)


def write_sorted_versions(warehouse_dir: Folder, versions: DataFrame) -> DataFrame:
    """Sort, number and write the versions, then return them in that order without sorting again."""
    numbered = add_global_row_number(
        versions, [F.asc_nulls_last("actor"), "start_year", "actorid"], "row_no"
    )
    Table(warehouse_dir, LISTING).replace(numbered)
    return numbered


def actors_scd_sorted_export(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write and return all versions, sorted by actor name (nulls last), start year and ID, and numbered from 1.

    The sort is distributed. Files hold consecutive ``row_no`` ranges in filename order, so any tool
    that reads them sequentially gets globally sorted rows.
    """
    return write_sorted_versions(
        open_warehouse(spark, warehouse), read_actor_history(spark, data_dir, warehouse)
    )


def actor_class_dimension(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Build a type-6 dimension from the repaired history, for reporting by historical, previous or latest class.

    ``version_key`` is a surrogate key derived only from the actor and start year, so it is stable
    across rebuilds. ``is_current`` marks the versions that cover the latest load period.
    """
    versions = read_actor_history(spark, data_dir, warehouse)
    window = entity_window(["actorid"], "start_year")
    last_load_year = last_period(versions, "current_year")
    return repair_intervals(versions, ACTOR_HISTORY).select(
        F.md5(F.concat_ws(":", "start_year", "actorid")).alias("version_key"),
        "actorid",
        F.row_number().over(window).alias("version_no"),
        "actor",
        "quality_class",
        "is_active",
        "start_year",
        "end_year",
        F.lag("quality_class").over(window).alias("previous_class"),
        F.last("quality_class")
        .over(unbounded_window(["actorid"], "start_year"))
        .alias("latest_class"),
        last_load_year.between(F.col("start_year"), F.col("end_year"))
        .eqNullSafe(True)
        .alias("is_current"),
    )
