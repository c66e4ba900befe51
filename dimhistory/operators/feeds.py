"""Reduce a raw feed with duplicate, corrected and incomplete rows to one row per fact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from dimhistory.functions.conditions import any_null
from dimhistory.operators.periods import running_window, entity_window
from dimhistory.operators.skew import bloom_filter_by_keys
from dimhistory.specs import FeedSpec


def is_complete(spec: FeedSpec) -> Column:
    """Return a predicate for rows whose key and period columns are all non-null."""
    return ~any_null(dict.fromkeys((*spec.keys, spec.period)))


def recorded_before(spec: FeedSpec, cutoff: str) -> Column:
    """Return a predicate for rows that the source recorded before ``cutoff``, an ISO date or timestamp."""
    return F.col(spec.recorded_at) < F.lit(cutoff).cast("timestamp_ntz")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key. Tied rows must be exact duplicates.

    Partial aggregation reduces a hot key to one row per task before the shuffle. All-numeric values are
    aggregated per column, which allows hash aggregation. Strings and arrays need sort aggregation,
    which is faster on a single struct.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    value_cols = [field.name for field in value_fields]
    if all(isinstance(field.dataType, NumericType) for field in value_fields):
        latest = df.groupBy(*keys).agg(
            *(F.max_by(name, order_col).alias(name) for name in value_cols)
        )
    else:
        latest = (
            df.groupBy(*keys)
            .agg(F.max_by(F.struct(*value_cols), order_col).alias("_row"))
            .select(*keys, "_row.*")
        )
    return latest.select(*df.columns)


def get_current_facts(
    feed: DataFrame, spec: FeedSpec, payload: Sequence[str] | None = None
) -> DataFrame:
    """Return the complete record with the highest record id for each fact.

    Pass ``payload`` to prune the feed to those columns, plus key, period and record id, before the shuffle.
    """
    if payload is not None:
        feed = feed.select(*_required_columns(spec, payload))
    return latest_per_key(feed.filter(is_complete(spec)), spec.keys, spec.record_id)


def get_period_facts(
    feed: DataFrame, spec: FeedSpec, period: int, payload: Sequence[str] | None = None
) -> DataFrame:
    """Return the current facts for one period. Shuffle size scales with the period, not the whole feed.

    If the period is not part of the key, a correction can move a fact to another period. Other periods
    are therefore searched, but only for this period's keys and for record ids above its minimum.
    """
    period_records = feed.filter(F.col(spec.period) == period)
    facts = get_current_facts(period_records, spec, payload)
    if spec.period in spec.keys:
        return facts
    is_later = (
        F.col(spec.record_id) > period_records.agg(F.min(spec.record_id)).first()[0]
    )
    other_records = bloom_filter_by_keys(
        feed.filter((F.col(spec.period) != period) & is_later),
        period_records,
        spec.keys,
    )
    other_max_ids = other_records.groupBy(*spec.keys).agg(
        F.max(spec.record_id).alias("_rival")
    )
    is_current = F.col("_rival").isNull() | (F.col("_rival") < F.col(spec.record_id))
    return (
        facts.join(other_max_ids, list(spec.keys), "left")
        .filter(is_current)
        .select(*facts.columns)
    )


def get_bitemporal_facts(
    feed: DataFrame, spec: FeedSpec, known_period: Column, payload: Sequence[str]
) -> DataFrame:
    """Return every record that was current at the end of some period, with the interval in which it was current.

    ``known_period`` is the period in which a row became known. A record is current from ``known_from``
    (inclusive) to ``replaced_in`` (exclusive; null if still current). Records are first deduplicated
    per fact and period, so the window stays bounded however many corrections a fact has.
    """
    records = feed.filter(is_complete(spec)).select(
        *_required_columns(spec, payload), known_period.alias("known_from")
    )
    running_max_id = F.max(spec.record_id).over(running_window(spec.keys, "known_from"))
    return (
        latest_per_key(records, [*spec.keys, "known_from"], spec.record_id)
        .withColumn("_counts", F.col(spec.record_id) == running_max_id)
        .filter("_counts")
        .select(
            *records.columns,
            F.lead("known_from")
            .over(entity_window(spec.keys, "known_from"))
            .alias("replaced_in")
        )
    )


def dedupe_records(feed: DataFrame, spec: FeedSpec, *columns: str) -> DataFrame:
    """Return the id and the given columns of each distinct record, including superseded records."""
    return feed.select(spec.record_id, *columns).distinct()


def get_rejected_records(
    feed: DataFrame, accepted: DataFrame, spec: FeedSpec
) -> DataFrame:
    """Return the feed rows that are not among the ``accepted`` facts, with the reason in ``outcome``.

    The reasons are repeated (a duplicate of a record), incomplete and superseded. Duplicates are
    identical, so they are collapsed into one row and counted in ``row_count``.
    """
    value_cols = [name for name in feed.columns if name != spec.record_id]
    records = feed.groupBy(spec.record_id).agg(
        F.count("*").alias("_copies"),
        *(F.first(name).alias(name) for name in value_cols)
    )
    flagged = records.join(
        accepted.select(spec.record_id, F.lit(True).alias("_accepted")),
        spec.record_id,
        "left",
    )
    original_outcome = F.struct(
        F.when(is_complete(spec), "superseded")
        .otherwise("incomplete")
        .alias("outcome"),
        F.col("_accepted").isNull().cast("bigint").alias("row_count"),
    )
    duplicate_outcome = F.struct(
        F.lit("repeated").alias("outcome"), (F.col("_copies") - 1).alias("row_count")
    )
    return flagged.select(
        *feed.columns, F.inline(F.array(original_outcome, duplicate_outcome))
    ).filter(F.col("row_count") > 0)


def _required_columns(spec: FeedSpec, payload: Sequence[str]) -> list[str]:
    return list(dict.fromkeys((*spec.keys, spec.period, spec.record_id, *payload)))
