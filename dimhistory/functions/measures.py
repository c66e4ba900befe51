"""Tiers, exact means and growth ratios of a numeric measure."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimhistory.specs import Tiers


def classify_tiers(measure: Column, tiers: Tiers) -> Column:
    """Return the label of the first band whose threshold the measure exceeds, or the default if null or unmatched."""
    return _first_matching_label(
        [(label, measure > threshold) for label, threshold in tiers.bands],
        tiers.default,
    )


def finite_or_null(measure: Column) -> Column:
    """Cast the measure to double, replacing NaN and infinite values with null."""
    value = measure.cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def to_scaled_measure(measure: Column, decimals: int | None) -> Column:
    """Convert a measure for summation, returning null if it is not a finite number.

    With ``decimals`` set, the result is a fixed-point integer scaled by ``10**decimals``. These sums
    are exact, so they do not depend on row order and the mean of 8.1 and 7.9 is 8, whereas floats
    give slightly more. They also aggregate much faster than Spark's decimal type.
    """
    if decimals is None:
        return finite_or_null(measure)
    return (measure.cast("double") * 10**decimals + F.signum(measure) / 2).try_cast(
        "bigint"
    )


def mean_from_total(total: Column, count: Column, decimals: int | None) -> Column:
    """Compute the mean as a double from a scaled total, returning null if ``count`` is 0."""
    return F.try_divide(total, count.cast("double") * 10 ** (decimals or 0))


def classify_mean(
    total: Column, count: Column, decimals: int | None, tiers: Tiers
) -> Column:
    """Return the tier of the mean. Fixed-point totals are compared without division."""
    if decimals is None:
        return classify_tiers(mean_from_total(total, count, None), tiers)
    scaled_bands = [
        (label, int(Decimal(str(threshold)).scaleb(decimals)))
        for label, threshold in tiers.bands
    ]
    return _first_matching_label(
        [
            (label, total > count.cast("bigint") * threshold)
            for label, threshold in scaled_bands
        ],
        tiers.default,
    )


def growth_ratio(first: Column, last: Column) -> Column:
    """Return ``last / first`` as a 32-bit float, or 0 if ``first`` is 0."""
    return F.when(first == 0, 0).otherwise(last / first).cast("float")


def _first_matching_label(cases: list[tuple[str, Column]], default: str) -> Column:
    label_expr = F.lit(default)
    for label, condition in reversed(cases):
        label_expr = F.when(condition, label).otherwise(label_expr)
    return label_expr
