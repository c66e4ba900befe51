"""An SCD2 history table that is loaded incrementally by period."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.folders import Folder
from dimhistory.operators import intervals, scd2
from dimhistory.operators.skew import repartition_by_key
from dimhistory.sources.table import PeriodGapError, Table
from dimhistory.specs import Scd2Spec, TableSpec

FINALIZED_IN = "settled_in"
NOT_FINALIZED = 2**31 - 1


class HistoryTable:
    """A table of SCD2 versions, partitioned by the load period in which they were finalized.

    A load reads and rewrites only the partition of mutable versions, which holds about one row per
    entity regardless of history length. The last loaded period is committed with the data, so
    later runs need no external state to determine which periods to skip.
    """

    def __init__(self, warehouse: Folder, table_spec: TableSpec, spec: Scd2Spec):
        self.spec = spec
        self.table = Table(
            warehouse,
            replace(
                table_spec.with_columns(**{FINALIZED_IN: "int"}),
                partition_by=FINALIZED_IN,
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(FINALIZED_IN)

    def loaded_through(self) -> int | None:
        """Return the last loaded period, or None if the table has never been written."""
        return self.table.recall("loaded_through")

    def replace(self, versions: DataFrame, loaded_through: int, **properties) -> None:
        """Create or replace the table with a backfill."""
        self.table.replace(
            self._settle(versions, loaded_through),
            loaded_through=loaded_through,
            **properties
        )

    def backfill(self, snapshots_df: DataFrame, end_period: int) -> None:
        """Create or replace the table from stored snapshots, repartitioned to bound the rows each task sorts."""
        repartitioned_df = repartition_by_key(
            snapshots_df, self.spec.keys, snapshots_df.count()
        )
        self.replace(
            scd2.scd2_backfill(repartitioned_df, self.spec, end_period), end_period
        )

    def import_once(self, versions: DataFrame, loaded_through: int) -> None:
        """Import an external history, unless the table already exists."""
        self.table.import_once(
            self._settle(versions, loaded_through), loaded_through=loaded_through
        )

    def load(self, snapshots_df: DataFrame, first: int, last: int) -> bool:
        """Atomically upsert the snapshots for periods ``first`` through ``last``.

        Skips periods that are already loaded and returns whether any new period was loaded. Raises
        ``PeriodGapError`` if ``first`` is later than the next expected period.
        """
        last_loaded = self.loaded_through()
        if last_loaded is not None:
            if first > last_loaded + 1:
                raise PeriodGapError(self.table.spec.name, last_loaded + 1, first)
            first = last_loaded + 1
        if first > last:
            return False
        mutable_df = self.table.read([NOT_FINALIZED]).drop(FINALIZED_IN)
        if first == last:
            updated_df = scd2.scd2_upsert_step(
                mutable_df, snapshots_df, self.spec, last
            )
        else:
            updated_df = scd2.scd2_catch_up(
                mutable_df, snapshots_df, self.spec, first, last
            )
        self.table.replace_partitions(
            self._settle(updated_df, last), [last, NOT_FINALIZED], loaded_through=last
        )
        return True

    def follow(self, source: Table) -> None:
        """Load all new periods from a cumulative table, or run a backfill if the history has never been loaded.

        Raises ``PeriodGapError`` if the source no longer contains the next period to load.
        """
        periods = source.partitions()
        last_loaded = self.loaded_through()
        if periods and last_loaded is None:
            self.backfill(source.read(), periods[-1])
        elif periods:
            self.load(
                source.read(period for period in periods if period > last_loaded),
                periods[0],
                periods[-1],
            )

    def roll_back(self, period: int) -> None:
        """Roll back all loads after ``period`` so they can be rerun. Older partitions are left unchanged."""
        last_loaded = self.loaded_through()
        if last_loaded is not None:
            target_period = min(period, last_loaded)
            affected_partitions = {
                target_period,
                NOT_FINALIZED,
                *(p for p in self.table.partitions() if p > target_period),
            }
            versions_df = intervals.roll_back(
                self.table.read(affected_partitions).drop(FINALIZED_IN),
                self.spec,
                period,
            )
            self.table.replace_partitions(
                self._settle(versions_df, target_period),
                affected_partitions,
                loaded_through=target_period,
            )

    def _settle(self, versions: DataFrame, loaded_through: int) -> DataFrame:
        is_mutable = scd2.is_mutable_version(self.spec, loaded_through + 1)
        return versions.withColumn(
            FINALIZED_IN, F.when(is_mutable, NOT_FINALIZED).otherwise(loaded_through)
        )
