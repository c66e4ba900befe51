"""Column expressions for history arrays, which may be null, empty or contain null elements."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_if_null(array: Column) -> Column:
    return F.coalesce(array, F.array())


def first_element(array: Column) -> Column:
    return F.try_element_at(array, F.lit(1))


def last_element(array: Column) -> Column:
    return F.try_element_at(array, F.lit(-1))


def starts_with(array: Column, prefix: Column) -> Column:
    """Check whether ``array`` starts with or equals ``prefix``. Neither may be null."""
    return F.slice(array, 1, F.array_size(prefix)) == prefix


def array_sum(array: Column, dtype: str) -> Column:
    """Sum the non-null elements as ``dtype``, returning 0 if there are none."""
    return F.aggregate(
        array,
        F.lit(0).cast(dtype),
        lambda total, value: F.coalesce(total + value, total),
    )


def join_with_commas(array: Column) -> Column:
    """Join the non-null elements into a comma-separated string."""
    return F.array_join(array.cast("array<string>"), ",")


def sort_by_fields(array: Column, fields: Sequence[str]) -> Column:
    """Sort an array of structs by the given fields, nulls last. Identical structs end up adjacent."""

    def with_sort_key(element: Column) -> Column:
        sort_key = [
            part for name in fields for part in (element[name].isNull(), element[name])
        ]
        return F.struct(*sort_key, element.alias("_element"))

    return F.sort_array(F.transform(array, with_sort_key))["_element"]
