"""Load the raw feeds into deduplicated fact tables with one row per key."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import Folder, open_warehouse
from dimhistory.models import (
    CREDIT_FEED,
    CREDITS,
    FIRST_LOAD_AT,
    SEASON_FACTS,
    SEASON_FEED,
)
from dimhistory.operators.feeds import (
    get_current_facts,
    get_period_facts,
    recorded_before,
    get_rejected_records,
)
from dimhistory.operators.mutations import upsert
from dimhistory.plans.erased import exclude_erased_actors
from dimhistory.session import run_concurrently
from dimhistory.sources.inputs import ACTOR_FILMS, PLAYER_SEASONS, InputTable
from dimhistory.sources.table import Table
from dimhistory.specs import FeedSpec, TableSpec

MERGED_CREDITS = TableSpec(
    "merged_credits",
    {
        name: CREDITS.columns[name]
        for name in ("actorid", "filmid", "actor", "film", "year", "votes", "rating")
    },
    key=CREDIT_FEED.keys,
)


def fact_feeds_landing(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Ingest both feeds into typed fact tables and return a reconciliation summary of the input rows.

    Accepted rows overwrite ``season_facts`` and ``credits``. Duplicate, incomplete and superseded rows
    are written to ``<feed>_rejected`` with the rejection reason. The summary has the row count and
    period range per feed and outcome, computed from the stored tables. Rows for actors erased from
    the warehouse are neither stored nor counted.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    feeds = [
        (PLAYER_SEASONS, SEASON_FEED, SEASON_FACTS),
        (ACTOR_FILMS, CREDIT_FEED, CREDITS),
    ]
    season_summary, credit_summary = run_concurrently(
        spark, partial(_ingest_feed, warehouse_dir, data_dir), feeds
    )
    return season_summary.unionByName(credit_summary)


def credits_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_load_at: str = FIRST_LOAD_AT,
) -> DataFrame:
    """Upsert the credits recorded since the initial load into ``merged_credits``.

    New credits are inserted in full. Existing credits only have their votes and rating updated, so title
    and year stay stable for downstream consumers. ``outcome`` is ``inserted``, ``updated`` or ``kept``.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    feed = exclude_erased_actors(warehouse_dir, ACTOR_FILMS.read(spark, data_dir))
    in_initial_load = recorded_before(CREDIT_FEED, first_load_at)
    table = Table(warehouse_dir, MERGED_CREDITS.with_columns(outcome="string"))
    payload_cols = list(MERGED_CREDITS.columns)
    if not table.exists():
        table.replace(
            get_current_facts(
                feed.filter(in_initial_load), CREDIT_FEED, payload_cols
            ).withColumn("outcome", F.lit("inserted"))
        )

    delta = get_current_facts(feed.filter(~in_initial_load), CREDIT_FEED, payload_cols)
    table.replace(
        upsert(
            table.read().drop("outcome"),
            delta,
            CREDIT_FEED.keys,
            ["votes", "rating"],
            outcome="outcome",
        )
    )
    return table.read()


def season_partition_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    season: int = 2018,
    first_load_at: str = FIRST_LOAD_AT,
) -> DataFrame:
    """Reload one season's partition of ``season_facts`` to pick up late-arriving and corrected rows.

    Other partitions are not rewritten. If the table does not exist, it is first initialized from
    the rows recorded before ``first_load_at``. Returns the full table.
    """
    feed = PLAYER_SEASONS.read(spark, data_dir)
    table = Table(open_warehouse(spark, warehouse), SEASON_FACTS)
    if not table.exists():
        initial_facts = get_current_facts(
            feed.filter(recorded_before(SEASON_FEED, first_load_at)), SEASON_FEED
        )
        table.replace(table.clustered(initial_facts))

    table.replace_partitions(get_period_facts(feed, SEASON_FEED, season), [season])
    return table.read().select(
        "player_name", "season", "record_id", "gp", "pts", "reb", "ast"
    )


def _ingest_feed(
    home: Folder, data_dir: str, source: InputTable, spec: FeedSpec, target: TableSpec
) -> DataFrame:
    feed = exclude_erased_actors(home, source.read(home.spark, data_dir))
    accepted_table = Table(home, target)
    accepted_table.replace(accepted_table.clustered(get_current_facts(feed, spec)))
    rejected_table = Table(
        home,
        TableSpec(f"{source.name}_rejected", source.columns).with_columns(
            outcome="string", row_count="bigint"
        ),
    )
    rejected_table.replace(get_rejected_records(feed, accepted_table.read(), spec))

    accepted_df = accepted_table.read().withColumns(
        {"outcome": F.lit("accepted"), "row_count": F.lit(1)}
    )
    return (
        accepted_df.unionByName(rejected_table.read())
        .groupBy(F.lit(source.name).alias("feed"), "outcome")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min(spec.period).alias("first_period"),
            F.max(spec.period).alias("last_period"),
        )
    )
