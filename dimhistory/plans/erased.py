"""Suppression list that prevents later loads from re-ingesting actors erased from the warehouse.

Only a SHA-256 digest of each id is stored. This is pseudonymization: anyone who can guess an id can test for it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.folders import Folder
from dimhistory.operators.skew import lookup_join
from dimhistory.sources.table import Table
from dimhistory.specs import TableSpec

DIGEST_COLUMN = "actorid_sha256"
ERASED_ACTORS = TableSpec(
    "erased_actors", {DIGEST_COLUMN: "string"}, key=(DIGEST_COLUMN,)
)


def record_erased_actors(warehouse_dir: Folder, actor_ids: DataFrame) -> None:
    """Add already deduplicated ``actorid`` values to the suppression list, skipping the write if none are new."""
    table = Table(warehouse_dir, ERASED_ACTORS)
    new_ids = _with_digest(actor_ids).join(table.read(), DIGEST_COLUMN, "left_anti")
    if not new_ids.isEmpty():
        table.append(new_ids.select(DIGEST_COLUMN))


def exclude_erased_actors(warehouse_dir: Folder, df: DataFrame) -> DataFrame:
    """Filter out rows that belong to erased actors. Rows without an ``actorid`` are kept."""
    table = Table(warehouse_dir, ERASED_ACTORS)
    if "actorid" not in df.columns or not table.exists():
        return df
    return lookup_join(
        _with_digest(df), table.read(), [DIGEST_COLUMN], "left_anti"
    ).drop(DIGEST_COLUMN)


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn(DIGEST_COLUMN, F.sha2("actorid", 256))
