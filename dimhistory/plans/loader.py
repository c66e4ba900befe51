"""Incrementally load a cumulative table from its feed, one period at a time."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dimhistory.folders import materialize
from dimhistory.operators.feeds import get_current_facts, get_period_facts
from dimhistory.operators.periods import get_period_bounds
from dimhistory.sources.history_table import HistoryTable
from dimhistory.sources.table import Table
from dimhistory.specs import CumulativeSpec, FeedSpec


@dataclass(frozen=True)
class SnapshotLoader:
    """Incremental loader. ``step(previous_snapshot, facts, model, period)`` builds each period's snapshot."""

    table: Table
    feed: DataFrame
    feed_spec: FeedSpec
    model: CumulativeSpec
    step: Callable[..., DataFrame]

    def load(self, period: int | None = None) -> int | None:
        """Write the snapshot for ``period`` (default: the next one). Return the period, or None if there is no data."""
        period = self._due(period)
        if period is not None:
            self.table.replace_partitions(
                self._snapshot(period, self._facts(period)), [period]
            )
        return period

    def refresh(self, history_table: HistoryTable, through: int | None = None) -> None:
        """Reload the latest period if its facts changed, load subsequent periods, then sync the history table.

        Without ``through``, loading stops at the first period with no current facts, so a record with
        an outlier period does not create extra snapshots.
        """
        latest_period = max(self.table.partitions(), default=None)
        if latest_period is not None and self._can_be_rebuilt(latest_period):
            snapshot = self._snapshot(
                latest_period, materialize(self._facts(latest_period))
            )
            if not self.table.holds(snapshot, [latest_period]):
                # Roll back the history first, so the next run still detects the change if this one is interrupted.
                history_table.roll_back(latest_period - 1)
                self.table.replace_partitions(snapshot, [latest_period])

        while (period := self._due()) is not None and (
            through is None or period <= through
        ):
            facts = materialize(self._facts(period))
            if through is None and facts.isEmpty():
                break
            self.table.replace_partitions(self._snapshot(period, facts), [period])
        history_table.follow(self.table)

    def _due(self, requested_period: int | None = None) -> int | None:
        period = self.table.period_to_load(requested_period)
        return self._first_period() if period is None else period

    def _first_period(self) -> int | None:
        return get_period_bounds(
            get_current_facts(self.feed, self.feed_spec, []), self.feed_spec.period
        )[0]

    def _can_be_rebuilt(self, period: int) -> bool:
        """Return whether a stored period can be fully rebuilt from the feed and the previous snapshot."""
        if period in self.table.imported_partitions():
            return False
        return period - 1 in self.table.partitions() or period == self._first_period()

    def _facts(self, period: int) -> DataFrame:
        return get_period_facts(
            self.feed, self.feed_spec, period, self.model.fact_columns
        )

    def _snapshot(self, period: int, facts: DataFrame) -> DataFrame:
        return self.step(self.table.read([period - 1]), facts, self.model, period)
