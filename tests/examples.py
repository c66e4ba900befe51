"""Two synthetic fact tables that are small enough to verify by hand."""

from pyspark.sql import DataFrame, SparkSession

from dimhistory.sources.frames import to_schema_ddl
from dimhistory.sources.inputs import ACTOR_FILMS, PLAYER_SEASONS
from tests.support import create_df

# Columns: player_name, season, pts, college.
SAMPLE_SEASONS = [
    ("Ana", 1999, 10.0, "North"),
    ("Ana", 2000, 15.0, None),
    ("Ana", 2001, 20.0, "South"),
    ("Ana", 2002, 20.5, None),
    ("Bo", 1999, 21.0, "East"),
    ("Bo", 2002, 22.0, "East"),
    ("Cy", 2000, 0.0, None),
    ("Cy", 2001, 12.0, None),
    ("Di", 2001, None, "West"),
    ("Di", 2002, 5.0, "West"),
    ("Ed", 2002, 16.0, None),
]

# Columns: actor, actorid, filmid, year, rating.
SAMPLE_CREDITS = [
    ("Fay", "a1", "f2", 2016, 7.9),
    ("Fay", "a1", "f1", 2016, 8.1),
    ("Fay", "a1", "f3", 2019, 9.5),
    ("Gus", "a2", "f4", 2017, 7.0),
    ("Gus", "a2", "f5", 2018, 5.0),
    ("Gus", "a2", "f6", 2019, 6.0),
    ("Gus", "a2", "f7", 2020, 10.0),
    ("Hal", "a3", "f8", 2019, None),
]


def seasons(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    facts = [
        dict(
            zip(("player_name", "season", "pts", "college"), row),
            gp=1,
            reb=0.0,
            ast=0.0,
        )
        for row in rows
    ]
    return create_df(spark, to_schema_ddl(PLAYER_SEASONS.columns), facts)


def credits(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    facts = [
        dict(
            zip(("actor", "actorid", "filmid", "year", "rating"), row),
            film=row[2],
            votes=100,
        )
        for row in rows
    ]
    return create_df(spark, to_schema_ddl(ACTOR_FILMS.columns), facts)


def create_sample_seasons(spark: SparkSession) -> DataFrame:
    return seasons(spark, SAMPLE_SEASONS)


def cast(spark: SparkSession) -> DataFrame:
    return credits(spark, SAMPLE_CREDITS)
