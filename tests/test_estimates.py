"""Approximate aggregations stay within tolerance of exact, brute-force results."""

from bisect import bisect_left, bisect_right
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from dimhistory.plans.facts import season_facts
from dimhistory.plans.feeds import (
    approx_actors_per_year,
    approx_long_histories,
    approx_points_quantiles,
)
from dimhistory.plans.feeds.estimates import QUANTILES
from dimhistory.sources.inputs import ACTOR_FILMS
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.fixture(params=["large", "awkward_data", "empty_data"])
def data_dir(request, data_root) -> str:
    return (
        str(data_root / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def test_approx_actors_per_year(spark, data_dir):
    _, actor_ids_by_year = run_sql(
        "SELECT year, list(actorid) FROM actor_films WHERE actorid IS NOT NULL AND year IS NOT NULL GROUP BY year",
        data_dir,
    )
    seen_ids = set()
    for estimate, (year, ids) in zip(
        collect_sorted_tuples(approx_actors_per_year(spark, data_dir)),
        actor_ids_by_year,
        strict=True,
    ):
        seen_ids |= set(ids)
        assert estimate[:2] == (year, len(ids))
        assert estimate[2:] == pytest.approx((len(set(ids)), len(seen_ids)), rel=0.03)


def test_estimates_are_unaffected_by_duplicates_and_row_order(
    spark, data_root, tmp_path
):
    source_dir = str(data_root / "sf0.1")
    source_df = ACTOR_FILMS.read(spark, source_dir).select("actorid", "year")
    duplicated_df = (
        source_df.union(source_df)
        .repartition(5)
        .sortWithinPartitions(F.desc("actorid"))
    )
    duplicated_df.write.parquet(f"{tmp_path}/actor_films.parquet")
    assert_same_rows(
        *(
            approx_actors_per_year(spark, input_dir).drop("row_count")
            for input_dir in (source_dir, str(tmp_path))
        )
    )


@pytest.mark.parametrize("min_films", [5, 100])
def test_approx_long_histories(spark, data_dir, min_films):
    _, exact_counts = run_sql(
        """SELECT actorid, count(DISTINCT filmid), count(*) FROM actor_films
           WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL GROUP BY actorid""",
        data_dir,
    )
    estimates_df = approx_long_histories(spark, data_dir, min_films=min_films)
    estimates_by_actor = {
        actorid: counts for actorid, *counts in collect_sorted_tuples(estimates_df)
    }
    for actorid, film_count, row_count in exact_counts:
        if actorid in estimates_by_actor:
            assert estimates_by_actor.pop(actorid) == [
                pytest.approx(film_count, rel=0.05),
                row_count,
            ]
            assert film_count > 0.95 * min_films
        else:
            assert film_count < 1.05 * min_films
    assert not estimates_by_actor


def test_approx_points_quantiles(spark, data_dir):
    facts = collect_sorted_tuples(
        season_facts(spark, data_dir, "pts").filter("pts IS NOT NULL"), "season", "pts"
    )
    points_by_season = [
        (season, [pts for _, pts in group])
        for season, group in groupby(facts, key=lambda fact: fact[0])
    ]
    for row, (season, points) in zip(
        collect_sorted_tuples(approx_points_quantiles(spark, data_dir)),
        points_by_season,
        strict=True,
    ):
        assert row[:2] == (season, len(points))
        for value, probability in zip(row[2:], QUANTILES.values(), strict=True):
            assert value in points
            assert bisect_left(points, value) <= (probability + 0.005) * len(points) + 1
            assert (
                bisect_right(points, value) >= (probability - 0.005) * len(points) - 1
            )
