"""Column roles and table definitions for each stage of the player and actor models."""

from dataclasses import replace

from dimhistory.sources import inputs
from dimhistory.specs import (
    EventSpec,
    FeedSpec,
    PeriodicSpec,
    Scd2Spec,
    TableSpec,
    Tiers,
)

# Tier thresholds for points per game and mean film rating.
SCORING_CLASSES = Tiers(
    bands=(("star", 20), ("good", 15), ("average", 10)), default="bad"
)
QUALITY_CLASSES = Tiers(bands=(("star", 8), ("good", 7), ("average", 6)), default="bad")

# Job defaults: the year range of the actor snapshots, the last backfill period of each
# SCD2 history, and the timestamp of the initial feed load.
FIRST_YEAR = 1970
LAST_YEAR = 2022
BACKFILL_YEAR = 2018
BACKFILL_SEASON = 2021
FIRST_LOAD_AT = "2019-01-01"

SEASON_FEED = FeedSpec(keys=("player_name", "season"), period="season")

PLAYER_MODEL = PeriodicSpec(
    keys=("player_name",),
    period="season",
    attributes=inputs.PLAYER_ATTRIBUTES,
    payload=("season", "gp", "pts", "reb", "ast"),
    measure="pts",
    tiers=SCORING_CLASSES,
    history="season_stats",
    tier="scoring_class",
    idle="years_since_last_season",
    snapshot_period="current_season",
)

PLAYER_HISTORY = Scd2Spec(
    keys=("player_name",),
    period="current_season",
    tracked=("scoring_class", "is_active"),
    start="start_season",
    end="end_season",
    stamp="current_season",
)

SEASON_FACTS = TableSpec(
    "season_facts",
    inputs.PLAYER_SEASONS.columns,
    key=SEASON_FEED.keys,
    partition_by="season",
)

PLAYERS = TableSpec(
    "players",
    inputs.PLAYER_SNAPSHOTS.columns,
    key=("player_name", "current_season"),
    partition_by="current_season",
    labels={"scoring_class": SCORING_CLASSES.labels},
)

PLAYERS_SCD = TableSpec(
    "players_scd",
    {
        "player_name": "string",
        "scoring_class": "string",
        "is_active": "boolean",
        "start_season": "int",
        "end_season": "int",
        "current_season": "int",
    },
    key=("player_name", "start_season"),
    labels={"scoring_class": SCORING_CLASSES.labels},
)

CREDIT_FEED = FeedSpec(keys=("actorid", "filmid"), period="year")

ACTOR_MODEL = EventSpec(
    keys=("actorid",),
    period="year",
    attributes=("actor",),
    payload=("year", "film", "filmid", "votes", "rating"),
    order=("filmid",),
    measure="rating",
    decimals=5,
    tiers=QUALITY_CLASSES,
    history="films",
    mean="avg_rating",
    tier="quality_class",
    snapshot_period="current_year",
)

ACTOR_HISTORY = Scd2Spec(
    keys=("actorid",),
    period="current_year",
    tracked=("quality_class", "is_active"),
    carried=("actor",),
    start="start_year",
    end="end_year",
    stamp="current_year",
)

AGENCY_HISTORY = replace(ACTOR_HISTORY, tracked=("agency", "is_exclusive"), carried=())

CREDITS = TableSpec("credits", inputs.ACTOR_FILMS.columns, key=CREDIT_FEED.keys)

ACTORS = TableSpec(
    "actors",
    inputs.ACTOR_SNAPSHOTS.columns,
    key=("actorid", "current_year"),
    partition_by="current_year",
    labels={"quality_class": QUALITY_CLASSES.labels},
)

ACTORS_SCD = TableSpec(
    "actors_scd",
    inputs.ACTOR_VERSIONS.columns,
    key=("actorid", "start_year"),
    labels={"quality_class": QUALITY_CLASSES.labels},
)
