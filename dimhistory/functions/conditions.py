"""Multi-column predicates that never evaluate to null."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def any_null(column_names: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in column_names))


def any_differs(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Check whether any pair of columns differs, using null-safe equality."""
    return any_of(~left.eqNullSafe(right) for left, right in pairs)


def is_unknown_label(column_name: str, labels: Iterable[str]) -> Column:
    """Check whether an enum column has a non-null value that does not exactly match any of ``labels``."""
    label = F.col(column_name)
    return label.isNotNull() & ~label.isin(*labels)
