"""Append batches to tables, validating each batch against the table's stored constraints."""

from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import Folder, open_warehouse
from dimhistory.models import ACTOR_HISTORY, ACTORS, ACTORS_SCD, PLAYERS
from dimhistory.operators.constraints import ConstraintViolation, has_invalid_label
from dimhistory.operators.periods import get_period_bounds
from dimhistory.plans.erased import exclude_erased_actors
from dimhistory.plans.tables import ACTIVITY_FLAG_LAGS, get_last_loaded_year
from dimhistory.session import run_concurrently
from dimhistory.sources.frames import create_report_df
from dimhistory.sources.history_table import NOT_FINALIZED, FINALIZED_IN, HistoryTable
from dimhistory.sources.inputs import ACTOR_SNAPSHOTS, ACTOR_VERSIONS, PLAYER_SNAPSHOTS
from dimhistory.sources.table import Table

REPORT_COLUMNS = {
    "table_name": "string",
    "delivery_no": "int",
    "outcome": "string",
    "offered_rows": "bigint",
    "invalid_rows": "bigint",
    "clashing_rows": "bigint",
    "stored_rows": "bigint",
}


class DeliveryResult(NamedTuple):
    outcome: str
    offered_rows: int
    invalid_rows: int
    clashing_rows: int
    stored_rows: int


def append_delivery(
    warehouse_dir: Folder, name: str, batch: DataFrame, **properties
) -> DeliveryResult:
    """Atomically append an external batch to a table, enforcing its stored key and label constraints."""
    table = Table.open(warehouse_dir, name)
    key_columns = list(table.spec.key)
    joined = batch.join(
        table.read().select(*key_columns, F.lit(True).alias("is_stored")),
        key_columns,
        "left",
    )
    counts = joined.agg(
        F.count("*"), F.count_if(has_invalid_label(table.spec)), F.count("is_stored")
    ).first()
    try:
        table.append(table.clustered(batch), imported=True, **properties)
    except ConstraintViolation as exc:
        return DeliveryResult(exc.problem, *counts, table.read().count())
    return DeliveryResult("appended", *counts, table.read().count())


def table_rules_across_loads(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Load legacy data into ``players``, ``actors`` and ``actors_scd`` with constraint checks, and report each batch.

    Each table gets four batches: valid rows before the last period, all other rows, valid rows of the last period,
    and a replay of that batch. A batch with an unknown label or an existing key is rejected entirely.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    versions = exclude_erased_actors(
        warehouse_dir, ACTOR_VERSIONS.read(spark, data_dir)
    )

    def load_batches(table: Table, source: DataFrame, properties: dict) -> list[tuple]:
        table.create()
        period_col = table.spec.key[-1]
        is_valid = ~has_invalid_label(table.spec)
        last_period = get_period_bounds(source, period_col)[1]
        is_valid_earlier = is_valid & (F.col(period_col) < last_period)
        is_valid_latest = is_valid & (F.col(period_col) == last_period)
        return [
            (
                table.spec.name,
                batch_no,
                *append_delivery(
                    warehouse_dir,
                    table.spec.name,
                    source.filter(condition),
                    **properties
                ),
            )
            for batch_no, condition in enumerate(
                [is_valid_earlier, ~is_valid_earlier, is_valid_latest, is_valid_latest],
                start=1,
            )
        ]

    history = HistoryTable(warehouse_dir, ACTORS_SCD, ACTOR_HISTORY)
    targets = [
        (
            Table(warehouse_dir, PLAYERS),
            PLAYER_SNAPSHOTS.read(spark, data_dir),
            {ACTIVITY_FLAG_LAGS: True},
        ),
        (
            Table(warehouse_dir, ACTORS),
            exclude_erased_actors(warehouse_dir, ACTOR_SNAPSHOTS.read(spark, data_dir)),
            {},
        ),
        (
            history.table,
            versions.withColumn(FINALIZED_IN, F.lit(NOT_FINALIZED)),
            {"loaded_through": get_last_loaded_year(versions)},
        ),
    ]
    return create_report_df(
        spark,
        list(chain(*run_concurrently(spark, load_batches, targets))),
        REPORT_COLUMNS,
    )
