"""Streaming jobs for film credits with duplicate, corrected and out-of-order records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import Folder, open_warehouse
from dimhistory.functions.measures import (
    classify_mean,
    mean_from_total,
    to_scaled_measure,
)
from dimhistory.models import ACTOR_MODEL, CREDIT_FEED, CREDITS, QUALITY_CLASSES
from dimhistory.operators.feeds import get_current_facts, is_complete
from dimhistory.sources.inputs import ACTOR_FILMS
from dimhistory.sources.table import Table
from dimhistory.specs import TableSpec
from dimhistory.streaming.source import MAX_BATCH_BYTES, TableStream
from dimhistory.streaming.stores import MergeOnReadTable, append_idempotently

COUNTED_CREDITS = TableSpec(
    "counted_credits",
    {
        name: CREDITS.columns[name]
        for name in ("actorid", "filmid", "record_id", "year", "rating")
    },
    key=CREDIT_FEED.keys,
)

ACTOR_QUALITY = TableSpec(
    "actor_quality",
    {
        "actorid": "string",
        "film_count": "bigint",
        "last_year": "int",
        "avg_rating": "float",
        "quality_class": "string",
        "years": "array<struct<year:int,films:bigint,rated:bigint,total:bigint>>",
    },
    key=("actorid",),
)


class CreditSink:
    """Upserts credits, keeping the record with the highest id regardless of arrival order."""

    def __init__(self, folder: Folder):
        self.credits = MergeOnReadTable(folder, CREDITS, order=CREDIT_FEED.record_id)
        self.incomplete = Table(folder, TableSpec("incomplete", ACTOR_FILMS.columns))

    def apply(self, batch_df: DataFrame, batch_token: str) -> None:
        append_idempotently(
            self.incomplete, batch_df.filter(~is_complete(CREDIT_FEED)), batch_token
        )
        self.credits.merge(get_current_facts(batch_df, CREDIT_FEED), batch_token)


class ActorQualitySink:
    """Incrementally maintains each actor's totals by adding new records and retracting superseded ones.

    An actor's other credits are never re-aggregated, however many there are. Totals are stored per year,
    since a correction can lower an actor's last year. Incomplete rows are ignored.
    """

    def __init__(self, folder: Folder):
        self.actors = MergeOnReadTable(folder, ACTOR_QUALITY)
        self.credits = MergeOnReadTable(
            folder, COUNTED_CREDITS, order=CREDIT_FEED.record_id
        )

    def apply(self, batch_df: DataFrame, batch_token: str) -> None:
        layer = self.credits.merge(
            get_current_facts(batch_df, CREDIT_FEED, ["rating"]), batch_token
        )
        new_df = self.credits.table.read([layer])
        old_df = self.credits.lookup(new_df, before_layer=layer)

        joined_df = new_df.alias("new").join(
            old_df.alias("old"), list(CREDIT_FEED.keys), "left"
        )
        upserts_df = joined_df.filter(
            F.col("old.record_id").isNull()
            | (F.col("old.record_id") < F.col("new.record_id"))
        )
        deltas_df = upserts_df.select(
            "actorid",
            F.inline(
                F.array(_build_credit_delta("new", 1), _build_credit_delta("old", -1))
            ),
        )
        totals_df = self.actors.lookup(new_df).select("actorid", F.inline("years"))
        self.actors.merge(
            _aggregate_actor_quality(
                totals_df.unionByName(deltas_df.filter("year IS NOT NULL"))
            ),
            batch_token,
        )


def stream_credits_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    follow: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the credit feed into a table with one row per credit, and return the table.

    The result is independent of arrival order and batch size.
    """
    folder = open_warehouse(spark, warehouse) / "stream_credits_upsert"
    sink = CreditSink(folder)
    stream = TableStream(folder, data_dir, ACTOR_FILMS, ACTOR_FILMS.columns, follow)
    stream.in_any_order(CREDIT_FEED.record_id, sink.apply, max_batch_bytes)
    return sink.credits.read().select(
        "actorid", "filmid", "record_id", "actor", "film", "year", "votes", "rating"
    )


def stream_actor_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    follow: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Aggregate the credit stream into each actor's film count, last year, mean rating and quality class.

    The result is independent of arrival order and batch size.
    """
    folder = open_warehouse(spark, warehouse) / "stream_actor_quality"
    sink = ActorQualitySink(folder)
    stream = TableStream(folder, data_dir, ACTOR_FILMS, COUNTED_CREDITS.columns, follow)
    stream.in_any_order(CREDIT_FEED.record_id, sink.apply, max_batch_bytes)
    return sink.actors.read().drop("years")


def _build_credit_delta(table_alias: str, sign: int) -> Column:
    """Build one credit's delta to its actor's yearly totals. ``sign`` is 1 to add it or -1 to retract it."""
    rating = to_scaled_measure(F.col(f"{table_alias}.rating"), ACTOR_MODEL.decimals)
    return F.struct(
        F.col(f"{table_alias}.year").alias("year"),
        F.lit(sign).alias("films"),
        (rating.isNotNull().cast("int") * sign).alias("rated"),
        (F.zeroifnull(rating) * sign).alias("total"),
    )


def _aggregate_actor_quality(contributions_df: DataFrame) -> DataFrame:
    sum_columns = ("films", "rated", "total")
    yearly_df = (
        contributions_df.groupBy("actorid", "year")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .filter("films > 0")
    )
    rating_sum = F.sum("total")
    rated_count = F.sum("rated")
    return yearly_df.groupBy("actorid").agg(
        F.sum("films").alias("film_count"),
        F.max("year").alias("last_year"),
        mean_from_total(rating_sum, rated_count, ACTOR_MODEL.decimals).alias(
            "avg_rating"
        ),
        classify_mean(
            rating_sum, rated_count, ACTOR_MODEL.decimals, QUALITY_CLASSES
        ).alias("quality_class"),
        F.collect_list(F.struct("year", *sum_columns)).alias("years"),
    )
