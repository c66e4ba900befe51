"""Streaming jobs for snapshots that arrive as complete periods in ascending order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.folders import Folder, open_warehouse
from dimhistory.models import ACTOR_HISTORY, ACTORS, ACTORS_SCD, PLAYER_HISTORY, PLAYERS
from dimhistory.operators.feeds import latest_per_key
from dimhistory.operators.periods import get_period_bounds
from dimhistory.operators.runs import detect_changes
from dimhistory.sources.history_table import HistoryTable
from dimhistory.sources.inputs import ACTOR_SNAPSHOTS, PLAYER_SNAPSHOTS
from dimhistory.sources.table import Table
from dimhistory.specs import TableSpec
from dimhistory.streaming.source import MAX_BATCH_ROWS, TableStream
from dimhistory.streaming.stores import MergeOnReadTable, append_idempotently

LAST_SEEN = TableSpec(
    "last_seen",
    {name: PLAYERS.columns[name] for name in (*PLAYERS.key, *PLAYER_HISTORY.tracked)},
    key=("player_name",),
)

CLASS_CHANGES = TableSpec("class_changes", LAST_SEEN.columns).with_columns(
    previous_season="int", previous_scoring_class="string", previous_is_active="boolean"
)


class ActorHistorySink:
    """Upserts a batch into the SCD Type 2 actor history, skipping years that are already loaded."""

    def __init__(self, folder: Folder):
        self.history = HistoryTable(folder, ACTORS_SCD.with_any_labels(), ACTOR_HISTORY)

    def apply(self, batch_df: DataFrame, batch_token: str) -> None:
        first_year, last_year = get_period_bounds(batch_df, ACTOR_HISTORY.period)
        if first_year is not None:
            # Years arrive in order, so any years between the last load and this batch have no snapshots.
            last_loaded_year = self.history.loaded_through()
            self.history.load(
                batch_df,
                first_year if last_loaded_year is None else last_loaded_year + 1,
                last_year,
            )


class ClassChangeSink:
    """Appends an event for each snapshot whose class or activity differs from the player's previous one.

    Each player's latest snapshot is stored to detect changes and to skip redelivered seasons.
    """

    def __init__(self, folder: Folder):
        self.events = Table(folder, CLASS_CHANGES)
        self.last_seen = MergeOnReadTable(folder, LAST_SEEN, order="current_season")

    def apply(self, batch_df: DataFrame, batch_token: str) -> None:
        incoming_df = batch_df.select(*LAST_SEEN.columns)
        last_seen_df = self.last_seen.lookup(incoming_df).withColumn(
            "seen_in", F.col("current_season")
        )
        snapshots_df = (
            last_seen_df.unionByName(incoming_df, allowMissingColumns=True)
            .withColumn(
                "seen_through", F.max("seen_in").over(Window.partitionBy("player_name"))
            )
            .filter("seen_in <=> seen_through OR current_season > seen_through")
        )
        changes_df = detect_changes(
            snapshots_df, ["player_name"], "current_season", PLAYER_HISTORY.tracked
        )
        events_df = changes_df.filter(F.col("change_indicator") == 1).withColumnRenamed(
            "previous_period", "previous_season"
        )
        # Write the events first: a retry must still see the player state from before this batch.
        append_idempotently(self.events, events_df, batch_token)
        self.last_seen.merge(
            latest_per_key(incoming_df, ["player_name"], "current_season"), batch_token
        )


def stream_actors_scd_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    follow: str | None = None,
    max_batch_rows: int = MAX_BATCH_ROWS,
) -> DataFrame:
    """Stream the actor snapshots into an initially empty SCD Type 2 history, and return it.

    A missing year closes an actor's version; a name change does not.
    """
    folder = open_warehouse(spark, warehouse) / "stream_actors_scd_upsert"
    sink = ActorHistorySink(folder)
    columns = (*ACTORS.key, *ACTOR_HISTORY.carried, *ACTOR_HISTORY.tracked)
    stream = TableStream(folder, data_dir, ACTOR_SNAPSHOTS, columns, follow)
    stream.by_whole_periods(ACTOR_HISTORY.period, sink.apply, max_batch_rows)
    return sink.history.read()


def stream_class_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    follow: str | None = None,
    max_batch_rows: int = MAX_BATCH_ROWS,
) -> DataFrame:
    """Stream the player snapshots, emit one event per change of class or activity, and return the events."""
    folder = open_warehouse(spark, warehouse) / "stream_class_changes"
    sink = ClassChangeSink(folder)
    stream = TableStream(folder, data_dir, PLAYER_SNAPSHOTS, LAST_SEEN.columns, follow)
    stream.by_whole_periods(PLAYER_HISTORY.period, sink.apply, max_batch_rows)
    return sink.events.read()
