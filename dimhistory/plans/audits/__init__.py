"""Data quality audits for the feeds and stored tables."""

from dimhistory.plans.audits.deliveries import table_rules_across_loads
from dimhistory.plans.audits.identities import (
    actor_identity_clusters,
    actor_identity_conflicts,
)
from dimhistory.plans.audits.tables import (
    actor_snapshot_drift,
    class_label_violations,
    primary_key_violations,
    scd_change_causes,
    scd_interval_audit,
    snapshot_continuity_audit,
    table_load_status,
)

__all__ = [
    "actor_identity_clusters",
    "actor_identity_conflicts",
    "actor_snapshot_drift",
    "class_label_violations",
    "primary_key_violations",
    "scd_change_causes",
    "scd_interval_audit",
    "snapshot_continuity_audit",
    "table_load_status",
    "table_rules_across_loads",
]
