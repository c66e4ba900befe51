"""Every job with reference SQL returns the same result as that SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dimhistory.catalog import discover_jobs, get_reference_sql
from tests.support import assert_matches_sql

JOBS = discover_jobs()
EXACT_JOBS = sorted(name for name, job in JOBS.items() if get_reference_sql(job))

# Jobs whose query plan changes when a key is skewed or a join side is too large to broadcast.
SIZE_AWARE_JOBS = [
    "actor_erasure",
    "actor_history_elements",
    "actor_identity_clusters",
    "actor_identity_conflicts",
    "actor_name_versions",
    "actors_cumulative_backfill",
    "actors_late_credit_restatement",
    "actors_next_year_load",
    "actors_scd_catch_up",
    "actors_scd_restatement",
    "actors_scd_sorted_export",
    "credit_rating_versions",
    "film_dimension_load",
    "players_late_fact_restatement",
    "record_running_totals",
    "records_with_actor_version",
    "stream_actor_quality",
]


def check(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(JOBS[name](spark, data_dir), JOBS[name], data_dir)


@pytest.fixture(scope="class", params=["medium_data", "awkward_data", "empty_data"])
def checks(request, spark):
    """Yield futures for the selected checks on one dataset. Small jobs mostly wait, so several run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    job_names = [
        case["name"] for case in selected_cases if case["checks"] == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(check, spark, name, data_dir) for name in job_names}
    pool.shutdown(cancel_futures=True)


class TestWithDefaultSettings:
    @pytest.mark.parametrize("name", EXACT_JOBS)
    def test_job(self, checks, name):
        checks[name].result()
