"""Input tables and their declared schemas. Each table is stored at ``<data_dir>/<name>.parquet``."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dimhistory.sources.frames import to_schema_ddl


@dataclass(frozen=True)
class InputTable:
    name: str
    columns: Mapping[str, str]

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema to avoid opening files for schema inference."""
        return spark.read.schema(to_schema_ddl(self.columns)).parquet(
            self.path(data_dir)
        )


PLAYER_ATTRIBUTES = (
    "height",
    "college",
    "country",
    "draft_year",
    "draft_round",
    "draft_number",
)

PLAYER_SEASONS = InputTable(
    "player_seasons",
    {
        "record_id": "bigint",
        "player_name": "string",
        **dict.fromkeys(PLAYER_ATTRIBUTES, "string"),
        "season": "int",
        "gp": "int",
        "pts": "float",
        "reb": "float",
        "ast": "float",
        "recorded_at": "timestamp_ntz",
    },
)

ACTOR_FILMS = InputTable(
    "actor_films",
    {
        "record_id": "bigint",
        "actor": "string",
        "actorid": "string",
        "film": "string",
        "filmid": "string",
        "year": "int",
        "votes": "int",
        "rating": "float",
        "recorded_at": "timestamp_ntz",
    },
)

PLAYER_SNAPSHOTS = InputTable(
    "player_snapshots",
    {
        "player_name": "string",
        **dict.fromkeys(PLAYER_ATTRIBUTES, "string"),
        "season_stats": "array<struct<season:int,gp:int,pts:float,reb:float,ast:float>>",
        "scoring_class": "string",
        "years_since_last_season": "int",
        "is_active": "boolean",
        "current_season": "int",
    },
)

ACTOR_SNAPSHOTS = InputTable(
    "actor_snapshots",
    {
        "actor": "string",
        "actorid": "string",
        "films": "array<struct<year:int,film:string,filmid:string,votes:int,rating:float>>",
        "avg_rating": "float",
        "quality_class": "string",
        "is_active": "boolean",
        "current_year": "int",
    },
)

ACTOR_VERSIONS = InputTable(
    "actor_versions",
    {
        "actor": "string",
        "actorid": "string",
        "quality_class": "string",
        "is_active": "boolean",
        "start_year": "int",
        "end_year": "int",
        "current_year": "int",
    },
)

ACTOR_AGENCY_VERSIONS = InputTable(
    "actor_agency_versions",
    {
        "actorid": "string",
        "agency": "string",
        "is_exclusive": "boolean",
        "start_year": "int",
        "end_year": "int",
        "current_year": "int",
    },
)

ERASURE_REQUESTS = InputTable(
    "erasure_requests",
    {"request_id": "bigint", "actorid": "string", "requested_at": "timestamp_ntz"},
)

EVENTS = InputTable(
    "events",
    {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "value": "double",
    },
)

ORDERS = InputTable(
    "orders",
    {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderdate": "timestamp_ntz",
        "o_orderpriority": "string",
    },
)

ALL_INPUTS = (
    PLAYER_SEASONS,
    ACTOR_FILMS,
    PLAYER_SNAPSHOTS,
    ACTOR_SNAPSHOTS,
    ACTOR_VERSIONS,
    ACTOR_AGENCY_VERSIONS,
    ERASURE_REQUESTS,
    EVENTS,
    ORDERS,
)
