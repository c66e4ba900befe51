"""Structured Streaming jobs that incrementally update tables from file sources.

Each job has a sink, a class whose ``apply`` writes one micro-batch. A sink keeps its state in tables
rather than a state store: there is no watermark, so late rows are never dropped, and batch jobs can
read the tables at any time. Applying a batch is idempotent, which makes restarts safe.

Each job has a companion ``<job>.sql`` that defines its expected final result in DuckDB SQL for the tests.
"""

from dimhistory.streaming.credits import stream_actor_quality, stream_credits_upsert
from dimhistory.streaming.players import stream_players_cumulative
from dimhistory.streaming.snapshots import (
    stream_actors_scd_upsert,
    stream_class_changes,
)

__all__ = [
    "stream_actor_quality",
    "stream_actors_scd_upsert",
    "stream_class_changes",
    "stream_credits_upsert",
    "stream_players_cumulative",
]
