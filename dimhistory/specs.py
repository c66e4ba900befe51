"""Specs that describe a table's column roles to the operators.

Periods are integers with step 1 (seasons, years, or day and month numbers). Column names that
begin with an underscore are reserved for the operators' temporary columns.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self


@dataclass(frozen=True)
class Tiers:
    """Thresholds for classifying a measure: the first one strictly exceeded sets the label, otherwise the default."""

    bands: tuple[tuple[str, float], ...]
    default: str

    def __post_init__(self) -> None:
        thresholds = [threshold for _, threshold in self.bands]
        if thresholds != sorted(set(thresholds), reverse=True):
            raise ValueError(
                f"bands must be listed from the highest bound down, got {thresholds}"
            )

    @property
    def labels(self) -> tuple[str, ...]:
        return (*(label for label, _ in self.bands), self.default)


@dataclass(frozen=True, kw_only=True)
class FeedSpec:
    """A raw feed that may contain duplicate, corrected or late-arriving records.

    ``keys`` identify a fact, and the record with the highest ``record_id`` is its current version.
    ``record_id`` is never null, and rows that share it are exact duplicates.
    """

    keys: tuple[str, ...]
    period: str
    record_id: str = "record_id"
    recorded_at: str = "recorded_at"


@dataclass(frozen=True, kw_only=True)
class CumulativeSpec:
    """A cumulative table with one row per entity and period, containing the entity's history to date.

    ``keys``, ``period``, ``attributes``, ``payload`` and ``measure`` name fact columns:
    attributes keep their latest non-null value, the payload forms one history element, and the
    measure determines the tier. The other fields name snapshot columns.
    """

    keys: tuple[str, ...]
    period: str
    attributes: tuple[str, ...] = ()
    payload: tuple[str, ...]
    measure: str
    tiers: Tiers = Tiers(bands=(), default="unranked")
    history: str = "history"
    tier: str = "tier"
    active: str = "is_active"
    snapshot_period: str = "snapshot_period"

    @property
    def fact_columns(self) -> tuple[str, ...]:
        """The fact columns required to build a snapshot."""
        return tuple(
            dict.fromkeys(
                (*self.keys, self.period, *self.attributes, *self.payload, self.measure)
            )
        )


@dataclass(frozen=True, kw_only=True)
class PeriodicSpec(CumulativeSpec):
    """A cumulative table with at most one fact per entity and period, tiered by the latest fact."""

    idle: str = "periods_idle"


@dataclass(frozen=True, kw_only=True)
class EventSpec(CumulativeSpec):
    """A cumulative table with any number of facts per entity and period, tiered by the cumulative mean.

    ``order`` sorts the facts within a period. If ``decimals`` is set, the measure is read as a
    decimal with that scale and summed exactly.
    """

    order: tuple[str, ...]
    mean: str = "mean"
    decimals: int | None = None

    def __post_init__(self) -> None:
        missing = {self.period, self.measure, *self.order} - set(self.payload)
        if missing:
            raise ValueError(f"the payload must include {sorted(missing)}")


@dataclass(frozen=True, kw_only=True)
class Scd2Spec:
    """An SCD Type 2 history: one version per entity and run of consecutive periods with equal ``tracked`` values.

    ``period`` is the period column of the source snapshots. ``carried`` columns keep their value
    from the start of the version and never trigger a new one. ``start`` and ``end`` are both
    inclusive, and ``stamp`` is the period of the load that last wrote the row.
    """

    keys: tuple[str, ...]
    period: str
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()
    start: str = "start_period"
    end: str = "end_period"
    stamp: str = "loaded_period"

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            *self.carried,
            *self.keys,
            *self.tracked,
            self.start,
            self.end,
            self.stamp,
        )


@dataclass(frozen=True)
class TableSpec:
    """The schema, constraints and partitioning of a stored table.

    ``columns`` maps names to Spark SQL types. Every write must satisfy the primary ``key`` and the
    ``labels`` allowed in enumerated columns. ``partition_by`` names an integer column.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    labels: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def with_any_labels(self) -> Self:
        """Return a copy without label constraints, to load external data as is. Stored constraints still apply."""
        return replace(self, labels={})

    def with_columns(self, **columns: str) -> Self:
        return replace(self, columns={**self.columns, **columns})

    def without_column(self, name: str) -> Self:
        return replace(
            self,
            columns={
                column: dtype
                for column, dtype in self.columns.items()
                if column != name
            },
        )

    def named(self, name: str) -> Self:
        return replace(self, name=name)
