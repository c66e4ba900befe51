"""Streaming job for season facts with late-arriving and corrected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import Folder, open_warehouse
from dimhistory.functions.arrays import join_with_commas, last_element
from dimhistory.functions.measures import classify_tiers
from dimhistory.models import PLAYER_MODEL, SCORING_CLASSES, SEASON_FACTS, SEASON_FEED
from dimhistory.operators.feeds import get_current_facts, is_complete
from dimhistory.operators.periods import last_period
from dimhistory.sources.inputs import PLAYER_SEASONS
from dimhistory.sources.table import Table
from dimhistory.specs import TableSpec
from dimhistory.streaming.source import MAX_BATCH_BYTES, TableStream
from dimhistory.streaming.stores import MergeOnReadTable, append_idempotently

# Each history element also stores its record id and attributes, so that any season can be corrected.
ELEMENT_FIELDS = (
    *PLAYER_MODEL.payload,
    SEASON_FEED.record_id,
    *PLAYER_MODEL.attributes,
)
ELEMENT_TYPE = ",".join(
    f"{name}:{SEASON_FACTS.columns[name]}" for name in ELEMENT_FIELDS
)

CURRENT_PLAYERS = TableSpec(
    "current_players",
    {
        "player_name": "string",
        **dict.fromkeys(PLAYER_MODEL.attributes, "string"),
        "season_stats": f"array<struct<{ELEMENT_TYPE}>>",
        "last_season": "int",
        "scoring_class": "string",
    },
    key=("player_name",),
)


class PlayerSink:
    """Maintains each player's attributes and history array, rebuilding only the players present in a batch."""

    def __init__(self, folder: Folder):
        self.players = MergeOnReadTable(folder, CURRENT_PLAYERS)
        self.incomplete = Table(folder, TableSpec("incomplete", PLAYER_SEASONS.columns))

    def apply(self, batch_df: DataFrame, batch_token: str) -> None:
        append_idempotently(
            self.incomplete, batch_df.filter(~is_complete(SEASON_FEED)), batch_token
        )
        incoming_df = batch_df.filter(is_complete(SEASON_FEED)).select(
            "player_name", *ELEMENT_FIELDS
        )
        existing_df = self.players.lookup(incoming_df).select(
            "player_name", F.inline("season_stats")
        )

        season = F.col("season")
        latest_attributes = (
            F.max_by(name, F.when(F.col(name).isNotNull(), season)).alias(name)
            for name in PLAYER_MODEL.attributes
        )
        facts_df = get_current_facts(existing_df.unionByName(incoming_df), SEASON_FEED)
        players_df = facts_df.groupBy("player_name").agg(
            *latest_attributes,
            F.sort_array(F.collect_list(F.struct(*ELEMENT_FIELDS))).alias(
                "season_stats"
            ),
            F.max(season).alias("last_season"),
            classify_tiers(F.max_by("pts", season), SCORING_CLASSES).alias(
                "scoring_class"
            ),
        )
        self.players.merge(players_df, batch_token)

    def snapshot(self) -> DataFrame:
        """Return the players as of the latest ingested season.

        Inactivity columns are derived at read time, so that a new season does not rewrite every player.
        """
        players_df = self.players.read()
        idle_seasons = F.col("current_season") - F.col("last_season")
        # A player's last season never decreases, so superseded rows cannot raise the maximum.
        current_df = players_df.withColumn(
            "current_season", last_period(self.players.table.read(), "last_season")
        )
        return current_df.withColumns(
            {"years_since_last_season": idle_seasons, "is_active": idle_seasons == 0}
        )


def stream_players_cumulative(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    follow: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the season feed into each player's latest cumulative snapshot, and return a summary of it.

    The result is independent of arrival order and batch size.
    """
    folder = open_warehouse(spark, warehouse) / "stream_players_cumulative"
    sink = PlayerSink(folder)
    stream = TableStream(
        folder, data_dir, PLAYER_SEASONS, PLAYER_SEASONS.columns, follow
    )
    stream.in_any_order(SEASON_FEED.record_id, sink.apply, max_batch_bytes)
    return sink.snapshot().select(
        "player_name",
        "current_season",
        join_with_commas(F.col("season_stats.season")).alias("seasons"),
        "college",
        last_element(F.col("season_stats.pts")).alias("last_pts"),
        "scoring_class",
        "years_since_last_season",
        "is_active",
    )
