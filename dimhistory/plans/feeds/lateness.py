"""Measure the impact of late-arriving and corrected credits on previously loaded years."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.measures import classify_mean, to_scaled_measure
from dimhistory.models import (
    ACTOR_MODEL,
    CREDIT_FEED,
    FIRST_YEAR,
    LAST_YEAR,
    QUALITY_CLASSES,
)
from dimhistory.operators.feeds import get_bitemporal_facts, is_complete
from dimhistory.operators.periods import densify_periods, running_window
from dimhistory.sources.inputs import ACTOR_FILMS


def late_fact_impact(
    spark: SparkSession, data_dir: str, *, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return the actors with records that arrived after their year was loaded, and the earliest year to rebuild.

    A late record is a correction if its credit has an earlier record, and an addition otherwise.
    Years before ``first_year`` are treated as part of the ``first_year`` load.
    """
    load_year = F.greatest("year", F.lit(first_year))
    complete_records = (
        ACTOR_FILMS.read(spark, data_dir)
        .filter(is_complete(CREDIT_FEED))
        .select(
            "actorid",
            "filmid",
            "record_id",
            load_year.alias("loaded_in"),
            F.year("recorded_at").alias("made_in"),
        )
    )
    is_late = F.col("made_in") > F.col("loaded_in")

    # Only late records are counted, so on-time records need no deduplication.
    records = (
        complete_records.filter(is_late)
        .distinct()
        .unionByName(complete_records.filter(~is_late))
    )
    credit_stats = records.groupBy("actorid", "filmid").agg(
        F.count_if(is_late).alias("late"),
        F.min_by(is_late, "record_id").cast("int").alias("added_late"),
        F.min(F.when(is_late, F.col("loaded_in"))).alias("rebuild_from"),
        F.max(F.col("made_in") - F.col("loaded_in")).alias("max_delay"),
    )
    return (
        credit_stats.filter(F.col("late") > 0)
        .groupBy("actorid")
        .agg(
            F.sum("added_late").alias("late_additions"),
            F.sum(F.col("late") - F.col("added_late")).alias("late_corrections"),
            F.min("rebuild_from").alias("rebuild_from"),
            F.max("max_delay").alias("max_delay"),
        )
    )


def actor_class_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the actor-years whose point-in-time class at year end differs from the class known today.

    These are exactly the rows where a backtest on today's history would have look-ahead bias. ``class_then``
    or ``class_now`` is null if the actor had no credit by that year. Past loads are not replayed: each record
    is added to its actor's running totals when it takes effect and subtracted when it is superseded.
    """
    records = get_bitemporal_facts(
        ACTOR_FILMS.read(spark, data_dir),
        CREDIT_FEED,
        F.year("recorded_at"),
        ["rating"],
    )
    year = F.col("year")
    superseded_year = F.col("replaced_in")
    delta_array = F.array(
        _build_view_delta(F.greatest("known_from", year), then=1),
        _build_view_delta(
            F.when(superseded_year.isNotNull(), F.greatest(superseded_year, year)),
            then=-1,
        ),
        _build_view_delta(F.when(superseded_year.isNull(), year), now=1),
    )
    scaled_rating = F.when(
        year >= first_year, to_scaled_measure(F.col("rating"), ACTOR_MODEL.decimals)
    )
    deltas = records.select(
        "actorid", scaled_rating.alias("rating"), F.inline(delta_array)
    ).filter(F.col("year") <= last_year)

    measures = {
        "films": F.lit(1),
        "rated": F.col("rating").isNotNull().cast("int"),
        "total": F.zeroifnull("rating"),
    }
    signed_measures = {
        f"{name}_{view}": measure * F.col(view)
        for name, measure in measures.items()
        for view in ("then", "now")
    }
    yearly_deltas = deltas.groupBy("actorid", "year").agg(
        *(F.sum(measure).alias(name) for name, measure in signed_measures.items())
    )
    running_totals = yearly_deltas.withColumns(
        {
            name: F.sum(name).over(running_window(["actorid"], "year"))
            for name in signed_measures
        }
    )
    classes = running_totals.select(
        "actorid", "year", _classify_for_view("then"), _classify_for_view("now")
    )
    dense_classes = densify_periods(
        classes, ["actorid"], "year", start=first_year, end=last_year
    )
    return dense_classes.filter("NOT class_then <=> class_now").select(*classes.columns)


def _build_view_delta(effective_year: Column, then: int = 0, now: int = 0) -> Column:
    """Build a delta that adds (1) or retracts (-1) a record in the point-in-time (``then``) and current (``now``) views."""
    return F.struct(
        effective_year.alias("year"), F.lit(then).alias("then"), F.lit(now).alias("now")
    )


def _classify_for_view(view: str) -> Column:
    label = classify_mean(
        F.col(f"total_{view}"),
        F.col(f"rated_{view}"),
        ACTOR_MODEL.decimals,
        QUALITY_CLASSES,
    )
    return F.when(F.col(f"films_{view}") > 0, label).alias(f"class_{view}")
