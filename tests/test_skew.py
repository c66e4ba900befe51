"""Tests that hot keys are detected and that skew handling does not change results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from dimhistory.operators.components import find_connected_components
from dimhistory.operators.sequences import (
    add_global_row_number,
    add_row_number_per_key,
    summarize_runs,
)
from dimhistory.operators.skew import (
    BROADCAST_BYTES_SETTING,
    find_hot_keys,
    fits_broadcast,
    lookup_join,
    salted_join,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    collect_sorted_tuples,
)

RECORD_SCHEMA = "key string, position bigint, value string"


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Return skewed records: half share one hot key, with short runs followed by runs spanning whole range buckets."""
    rng = random.Random(3)
    positions = sorted(rng.sample(range(-(2**40), 2**40), 1200))
    hot_values = rng.choices(["a", "a", "b", None], k=200) + [None] * 350 + ["a"] * 50
    hot_rows = [
        ("hot", position, value) for position, value in zip(positions[::2], hot_values)
    ]
    cold_rows = [
        (f"k{rng.randrange(200)}", position, rng.choice("ab"))
        for position in positions[1::2]
    ]
    return rng.sample(hot_rows + cold_rows, len(positions))


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_small_input_has_no_hot_keys(spark, records):
    assert find_hot_keys(create_df(spark, RECORD_SCHEMA, records), ["key"]) is None


def test_only_hot_key_is_salted(spark, records, as_if_large):
    df = create_df(spark, RECORD_SCHEMA, records)
    hot_keys = find_hot_keys(df, ["key"])
    assert set(collect_sorted_tuples(df.select(F.col("key") == "hot", *hot_keys))) == {
        (False, False, 1),
        (True, True, 64),
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, records, as_if_large, how):
    df = create_df(
        spark,
        RECORD_SCHEMA,
        [*records, *((None, position, "x") for position in range(300))],
    )
    lookup_df = create_df(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("k1", 3), ("absent", 4), (None, 5)],
    )
    salted_df = salted_join(df, lookup_df, ["key"], find_hot_keys(df, ["key"]), how)
    assert_same_rows(salted_df, df.join(lookup_df, "key", how))


def test_salted_join_reduces_partition_skew(spark, records, as_if_large):
    df = create_df(spark, RECORD_SCHEMA, records)
    counts_df = df.groupBy("key").agg(F.count("*").alias("size"))
    assert get_max_partition_fraction(df.join(counts_df, "key")) > 0.55
    assert (
        get_max_partition_fraction(
            salted_join(df, counts_df, ["key"], find_hot_keys(df, ["key"]))
        )
        < 0.4
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, records, settings):
    df = create_df(spark, RECORD_SCHEMA, records)
    lookup_df = create_df(spark, "key string", [("x" * 500,), ("hot",)])
    for limit, expected in ((1000, True), (100, False)):
        settings(
            {BROADCAST_BYTES_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
        )
        assert fits_broadcast(lookup_df) is expected
        assert (
            "Broadcast"
            in get_executed_plan(lookup_join(df, lookup_df, ["key"], "left_semi"))
        ) is expected


def test_row_numbers_are_exact_across_range_buckets(spark, records, as_if_large):
    expected = [
        (*record, row_number)
        for _, group in groupby(sorted(records), key=lambda record: record[0])
        for row_number, record in enumerate(group, start=1)
    ]
    df = create_df(spark, RECORD_SCHEMA, records)
    numbered_df = add_row_number_per_key(
        df, ["key"], ["position"], "number", find_hot_keys(df, ["key"])
    )
    assert_same_rows(numbered_df, expected)


@pytest.mark.parametrize("tasks", [4, 23])
def test_runs_are_merged_across_range_buckets(
    spark, records, as_if_large, settings, tasks
):
    expected = []
    for key, key_records in groupby(sorted(records), key=lambda record: record[0]):
        for run_number, (value, run) in enumerate(
            groupby(key_records, key=lambda record: record[2]), start=1
        ):
            positions = [position for _, position, _ in run]
            expected.append(
                (key, positions[0], value, positions[-1], run_number, len(positions))
            )

    settings({"spark.sql.shuffle.partitions": tasks})
    df = create_df(spark, RECORD_SCHEMA, records)
    assert_same_rows(
        summarize_runs(df, ["key"], "position", ["value"], find_hot_keys(df, ["key"])),
        expected,
    )


def test_global_row_numbering_is_ordered_and_distributed(spark, records, as_if_large):
    numbered_df = add_global_row_number(
        create_df(spark, RECORD_SCHEMA, records), ["key", "position"], "number"
    )
    assert [tuple(row) for row in numbered_df.collect()] == [
        (n, *row) for n, row in enumerate(sorted(records), start=1)
    ]
    assert get_max_partition_fraction(numbered_df) < 0.4


@pytest.mark.parametrize("large", [False, True])
def test_connected_components_handle_long_chains_and_high_degree_links(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    chain = random.Random(5).sample(range(1000, 1100), 100)
    edges = [
        (member, f"link {index}")
        for index, endpoints in enumerate(zip(chain, chain[1:]))
        for member in endpoints
    ]
    edges += [(member, "crowded") for member in range(300)]
    edges += [
        (member, f"alias {alias}")
        for alias in range(400, 450)
        for member in (alias, 499)
    ]
    edges += [
        (700, None),
        (701, None),
        (702, "alone"),
        (None, "alone"),
        (None, "crowded"),
    ]

    components = [chain, range(300), [*range(400, 450), 499], [700], [701], [702]]
    expected = [
        (member, min(component), len(component))
        for component in components
        for member in component
    ]
    assert_same_rows(
        find_connected_components(
            create_df(spark, "member int, link string", edges * 2), "member", "link"
        ),
        expected,
    )
