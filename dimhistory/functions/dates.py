"""Conversions between dates and integer day or month periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_epoch_day(timestamp: Column) -> Column:
    return F.unix_date(timestamp.cast("date"))


def from_epoch_day(epoch_day: Column) -> Column:
    return F.date_from_unix_date(epoch_day)


def to_month_index(timestamp: Column) -> Column:
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def first_day_of_month(month_index: Column) -> Column:
    return F.make_date(
        F.floor(month_index / 12).cast("int"), F.pmod(month_index, 12) + 1, F.lit(1)
    )
