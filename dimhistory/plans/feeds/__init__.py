"""Raw feed jobs: ingestion, correction tracking and approximate profiling."""

from dimhistory.plans.feeds.estimates import (
    approx_actors_per_year,
    approx_long_histories,
    approx_points_quantiles,
)
from dimhistory.plans.feeds.films import film_dimension_load
from dimhistory.plans.feeds.landing import (
    credits_upsert,
    fact_feeds_landing,
    season_partition_reload,
)
from dimhistory.plans.feeds.lateness import actor_class_revisions, late_fact_impact
from dimhistory.plans.feeds.records import (
    actor_name_versions,
    credit_rating_versions,
    record_running_totals,
    records_with_actor_version,
)

__all__ = [
    "actor_class_revisions",
    "actor_name_versions",
    "approx_actors_per_year",
    "approx_long_histories",
    "approx_points_quantiles",
    "credit_rating_versions",
    "credits_upsert",
    "fact_feeds_landing",
    "film_dimension_load",
    "late_fact_impact",
    "record_running_totals",
    "records_with_actor_version",
    "season_partition_reload",
]
