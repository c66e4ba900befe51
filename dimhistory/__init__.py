"""Cumulative snapshot tables and type-2 slowly changing dimensions on PySpark."""

from dimhistory.specs import (
    EventSpec,
    FeedSpec,
    PeriodicSpec,
    Scd2Spec,
    TableSpec,
    Tiers,
)

__all__ = ["EventSpec", "FeedSpec", "PeriodicSpec", "Scd2Spec", "TableSpec", "Tiers"]
