"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dimhistory import TableSpec, streaming
from dimhistory.sources.frames import to_schema_ddl
from dimhistory.sources.inputs import (
    ACTOR_FILMS,
    ACTOR_SNAPSHOTS,
    PLAYER_SEASONS,
    PLAYER_SNAPSHOTS,
)
from dimhistory.streaming.credits import ActorQualitySink, CreditSink
from dimhistory.streaming.source import TableStream
from dimhistory.streaming.stores import MAX_LAYERS, MergeOnReadTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    create_df,
    stop_before_publishing,
    collect_sorted_tuples,
)

# (job, input source, number of tables written per batch, filter for the rows that arrive first)
STREAMS = [
    (streaming.stream_credits_upsert, ACTOR_FILMS, 2, "hash(record_id) > 0"),
    (streaming.stream_actor_quality, ACTOR_FILMS, 2, "hash(record_id) > 0"),
    (streaming.stream_players_cumulative, PLAYER_SEASONS, 2, "hash(record_id) > 0"),
    (streaming.stream_actors_scd_upsert, ACTOR_SNAPSHOTS, 1, "current_year < 2022"),
    (streaming.stream_class_changes, PLAYER_SNAPSHOTS, 2, "current_season < 2021"),
]


def add_files(df, source, data_dir, files=1):
    df.repartition(files).write.mode("append").parquet(source.path(data_dir))


@pytest.mark.parametrize(("job", "source", "tables", "early"), STREAMS)
def test_stream_matches_batch_after_restart_and_new_files(
    spark, awkward_data, tmp_path, job, source, tables, early
):
    def run_job():
        return job(spark, str(tmp_path), warehouse=f"{tmp_path}/warehouse")

    source_df = source.read(spark, awkward_data)
    add_files(source_df.filter(early), source, tmp_path)
    with stop_before_publishing(2 * tables):
        run_job()
    add_files(source_df.filter(f"NOT {early}"), source, tmp_path)
    assert_matches_sql(run_job(), job, awkward_data)
    add_files(source_df, source, tmp_path)
    assert_matches_sql(run_job(), job, awkward_data)


def test_batch_retried_after_write_creates_no_duplicates(
    spark, awkward_data, warehouse
):
    feed_df = ACTOR_FILMS.read(spark, awkward_data)
    sink = CreditSink(warehouse)
    stream = TableStream(warehouse, awkward_data, ACTOR_FILMS, ACTOR_FILMS.columns)

    def write_then_fail(batch_df, token):
        sink.apply(batch_df, token)
        if token.endswith("/1"):
            raise RuntimeError("stopped on purpose")

    with pytest.raises(Exception, match="stopped on purpose"):
        stream.in_any_order("record_id", write_then_fail)
    stream.in_any_order("record_id", sink.apply)
    assert_same_rows(
        sink.incomplete.read(),
        feed_df.filter("actorid IS NULL OR filmid IS NULL OR year IS NULL"),
    )
    assert len(sink.credits.table.partitions()) == 3


def test_multi_file_feed_is_read_in_place_in_bounded_batches(
    spark, small_data, warehouse, tmp_path
):
    feed_df = ACTOR_FILMS.read(spark, small_data)
    batch_sizes = []
    add_files(feed_df, ACTOR_FILMS, tmp_path, files=5)
    stream = TableStream(warehouse, str(tmp_path), ACTOR_FILMS, ["record_id"])
    stream.in_any_order(
        "record_id",
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        max_batch_bytes=1,
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (5, feed_df.count())
    assert list(Path(warehouse.path).rglob("*.parquet")) == []


def test_batches_contain_complete_ordered_periods_for_any_file_layout(
    spark, small_data, warehouse, tmp_path
):
    snapshots_df = PLAYER_SNAPSHOTS.read(spark, small_data)
    batches = {}
    add_files(snapshots_df, PLAYER_SNAPSHOTS, tmp_path, files=3)

    def record_seasons(batch_df, token):
        batches[token] = [
            season for (season,) in collect_sorted_tuples(batch_df, "current_season")
        ]

    TableStream(
        warehouse, str(tmp_path), PLAYER_SNAPSHOTS, ["current_season"]
    ).by_whole_periods("current_season", record_seasons)
    assert len(batches) == 3 and not any(token.startswith("None") for token in batches)
    assert [
        (season,) for batch in batches.values() for season in batch
    ] == collect_sorted_tuples(snapshots_df, "current_season")
    assert (
        sum(len(set(batch)) for batch in batches.values())
        == snapshots_df.select("current_season").distinct().count()
    )


def test_running_stream_retracts_superseded_credit(spark, warehouse, tmp_path):
    def ingest_and_collect(*records):
        rows = [
            dict(zip(("record_id", "filmid", "year", "rating"), record), actorid="a")
            for record in records
        ]
        add_files(
            create_df(spark, to_schema_ddl(ACTOR_FILMS.columns), rows),
            ACTOR_FILMS,
            tmp_path,
        )
        for query in spark.streams.active:
            query.processAllAvailable()
        return collect_sorted_tuples(
            sink.actors.read(), "film_count", "last_year", "avg_rating", "quality_class"
        )

    sink = ActorQualitySink(warehouse / "stream_actor_quality")
    job = streaming.stream_actor_quality
    assert ingest_and_collect() == []
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job, spark, str(tmp_path), warehouse=warehouse.path, follow="0 seconds"
        )
        try:
            while not (spark.streams.active or future.done()):
                time.sleep(0.05)
            assert ingest_and_collect((1, "f1", 2000, 8.1), (3, "f2", 2010, 9.9)) == [
                (2, 2010, 9.0, "star")
            ]
            assert ingest_and_collect((4, "f2", 1999, 7.9)) == [(2, 2000, 8.0, "good")]
            assert ingest_and_collect((2, "f2", 2020, 1.0)) == [(2, 2000, 8.0, "good")]
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_tuples(future.result(), "actorid", "film_count") == [("a", 2)]


@pytest.mark.parametrize("wanted", [3, 500])
def test_lookup_returns_matches_and_pushes_down_small_key_sets(
    spark, warehouse, as_if_large, wanted
):
    table = MergeOnReadTable(
        warehouse, TableSpec("counters", {"id": "bigint"}, key=("id",))
    )
    table.merge(spark.range(1_000, 0, -1, numPartitions=1), "first")
    assert [row.id for row in table.read().collect()] == list(range(1, 1_001))
    matched_df = table.lookup(spark.range(wanted))
    assert ("PushedFilters: [In(id" in get_executed_plan(matched_df)) is (wanted == 3)
    assert_same_rows(matched_df, spark.range(1, wanted))


def test_compaction_limits_layer_count_without_rewriting_base_layer(spark, warehouse):
    table = MergeOnReadTable(
        warehouse,
        TableSpec("counters", {"id": "bigint", "value": "bigint"}, key=("id",)),
    )
    base_layer = table.merge(spark.range(50_000).withColumn("value", F.lit(0)), "bulk")
    base_files = sorted(table.table.read([base_layer]).inputFiles())

    num_batches = 2 * MAX_LAYERS
    for batch_id in range(1, num_batches + 1):
        table.merge(
            create_df(
                spark, "id bigint, value bigint", [(0, batch_id), (batch_id, batch_id)]
            ),
            f"batch {batch_id}",
        )
        assert len(table.table.partitions()) <= MAX_LAYERS
    assert sorted(table.table.read([base_layer]).inputFiles()) == base_files
    assert table.read().count() == 50_000
    assert collect_sorted_tuples(table.read().filter("value > 0")) == [
        (0, num_batches),
        *((n, n) for n in range(1, num_batches + 1)),
    ]
