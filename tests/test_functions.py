"""Edge-case tests for the shared column expressions."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from dimhistory import Tiers
from dimhistory.functions.arrays import (
    array_sum,
    first_element,
    last_element,
    sort_by_fields,
    starts_with,
)
from dimhistory.functions.dates import (
    to_epoch_day,
    from_epoch_day,
    first_day_of_month,
    to_month_index,
)
from dimhistory.functions.measures import (
    classify_mean,
    classify_tiers,
    growth_ratio,
    to_scaled_measure,
)
from dimhistory.models import SCORING_CLASSES
from tests.support import create_df


def evaluate(spark, schema, rows, expression) -> list:
    """Apply ``expression`` to the schema's columns and return its value for each row."""
    df = create_df(spark, schema, rows)
    return [
        value for (value,) in df.select(expression(*map(F.col, df.columns))).collect()
    ]


def test_tier_bounds_are_exclusive_and_null_maps_to_default(spark):
    points = [(20.1,), (20.0,), (15.0,), (10.0,), (None,)]
    labels = evaluate(
        spark, "pts float", points, lambda pts: classify_tiers(pts, SCORING_CLASSES)
    )
    assert labels == ["star", "good", "average", "bad", "bad"]


def test_tiers_require_descending_bounds():
    with pytest.raises(ValueError, match="highest bound"):
        Tiers(bands=(("low", 1), ("high", 2)), default="none")


def test_scaled_measure_matches_decimal_half_up_rounding(spark):
    values = [tenths / 10 for tenths in range(-100, 101)] + [
        0.015625,
        -0.015625,
        1234.567891,
    ]
    pairs = evaluate(
        spark,
        "x float",
        [(value,) for value in values],
        lambda x: F.struct(x, to_scaled_measure(x, 5)),
    )
    assert all(
        scaled == Decimal(x).scaleb(5).to_integral_value(ROUND_HALF_UP)
        for x, scaled in pairs
    )


@pytest.mark.parametrize("decimals", [None, 5])
def test_scaled_measure_is_null_for_non_finite_values(spark, decimals):
    values = [(None,), (float("nan"),), (float("inf"),), (float("-inf"),)]
    assert (
        evaluate(spark, "x double", values, lambda x: to_scaled_measure(x, decimals))
        == [None] * 4
    )


def test_classify_mean_is_exact_at_tier_boundary(spark):
    tiers = Tiers(bands=(("above", 7.1),), default="not above")
    count = 10**12
    totals = [(710_000 * count, count), (710_000 * count + 1, count), (0, 0)]
    labels = evaluate(
        spark,
        "total bigint, count bigint",
        totals,
        lambda *cols: classify_mean(*cols, 5, tiers),
    )
    assert labels == ["not above", "above", "not above"]


def test_growth_ratio_from_zero_is_zero_even_if_last_value_is_null(spark):
    pairs = [(2.0, 5.0), (0.0, None), (None, 1.0), (1.0, None)]
    assert evaluate(spark, "first float, last float", pairs, growth_ratio) == [
        2.5,
        0.0,
        None,
        None,
    ]


def test_array_functions_handle_nulls_and_empty_arrays(spark):
    def summarize(values):
        return F.array(
            first_element(values), last_element(values), array_sum(values, "bigint")
        )

    arrays = [(None,), ([],), ([None, 2**31 - 1, 2],)]
    expected = [[None, None, None], [None, None, 0], [None, 2, 2**31 + 1]]
    assert evaluate(spark, "values array<int>", arrays, summarize) == expected


def test_starts_with_distinguishes_null_struct_from_struct_with_null_fields(spark):
    schema = "whole array<struct<a:int>>, part array<struct<a:int>>"
    pairs = [
        ([None, (1,)], [None]),
        ([None, (1,)], [(None,)]),
        ([], []),
        ([(1,)], [(1,), (2,)]),
    ]
    assert evaluate(spark, schema, pairs, starts_with) == [True, False, True, False]


def test_sort_by_fields_puts_nulls_last(spark):
    elements = [(None, "a"), (2, None), (2, "b"), (1, "z")]
    sort_elements = partial(sort_by_fields, fields=["n", "s"])
    [sorted_elements] = evaluate(
        spark, "xs array<struct<n:int,s:string>>", [(elements,)], sort_elements
    )
    assert sorted_elements == [(1, "z"), (2, "b"), (2, None), (None, "a")]


def test_day_and_month_indexes_are_consecutive_across_epoch(spark):
    def round_trip_periods(timestamp):
        day = to_epoch_day(timestamp)
        month = to_month_index(timestamp)
        return F.struct(
            day, from_epoch_day(day), month - 1970 * 12, first_day_of_month(month)
        )

    timestamps = [(datetime(1969, 12, 31, 23, 59, 59),), (datetime(1970, 1, 1),)]
    assert evaluate(spark, "moment timestamp_ntz", timestamps, round_trip_periods) == [
        (-1, date(1969, 12, 31), -1, date(1969, 12, 1)),
        (0, date(1970, 1, 1), 0, date(1970, 1, 1)),
    ]
