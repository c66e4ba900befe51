"""Jobs for the actor model, which allows any number of film credits per actor and year."""

from dimhistory.plans.actors.careers import (
    actor_cohort_retention,
    actor_history_elements,
    actor_idle_counters,
    actor_year_spine,
    history_growth_by_year,
)
from dimhistory.plans.actors.erasure import actor_erasure
from dimhistory.plans.actors.exports import (
    actor_class_dimension,
    actors_scd_sorted_export,
)
from dimhistory.plans.actors.loads import (
    actors_cumulative_backfill,
    actors_next_year_load,
    film_history_cleanup,
)
from dimhistory.plans.actors.lookups import (
    actor_history_temporal_join,
    class_population_by_year,
    class_tenure_survival,
    distinct_snapshot_states,
    scd_expand_to_years,
    scd_state_as_of,
)
from dimhistory.plans.actors.recovery import (
    actors_scd_from_snapshot,
    actors_scd_reconciliation,
)
from dimhistory.plans.actors.repairs import (
    actors_history_takeover,
    actors_scd_restatement,
    scd_merge_adjacent_versions,
    scd_rollback,
)
from dimhistory.plans.actors.restatement import actors_late_credit_restatement
from dimhistory.plans.actors.versions import (
    actors_end_to_end,
    actors_scd_backfill,
    actors_scd_catch_up,
    actors_scd_restart_and_replay,
    actors_scd_upsert_year,
    actors_yearly_refresh,
    scd_backfill_carried_name,
    scd_delta_classes,
)

__all__ = [
    "actor_class_dimension",
    "actor_cohort_retention",
    "actor_erasure",
    "actor_history_elements",
    "actor_history_temporal_join",
    "actor_idle_counters",
    "actor_year_spine",
    "actors_cumulative_backfill",
    "actors_end_to_end",
    "actors_history_takeover",
    "actors_late_credit_restatement",
    "actors_next_year_load",
    "actors_scd_backfill",
    "actors_scd_catch_up",
    "actors_scd_from_snapshot",
    "actors_scd_reconciliation",
    "actors_scd_restart_and_replay",
    "actors_scd_restatement",
    "actors_scd_sorted_export",
    "actors_scd_upsert_year",
    "actors_yearly_refresh",
    "class_population_by_year",
    "class_tenure_survival",
    "distinct_snapshot_states",
    "film_history_cleanup",
    "history_growth_by_year",
    "scd_backfill_carried_name",
    "scd_delta_classes",
    "scd_expand_to_years",
    "scd_merge_adjacent_versions",
    "scd_rollback",
    "scd_state_as_of",
]
