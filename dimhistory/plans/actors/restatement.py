"""Restate ``actors`` when records arrive for years that are already loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import materialize, open_warehouse
from dimhistory.models import (
    ACTOR_MODEL,
    ACTORS,
    BACKFILL_YEAR,
    CREDIT_FEED,
    FIRST_LOAD_AT,
    FIRST_YEAR,
)
from dimhistory.operators.constraints import ConstraintViolation
from dimhistory.operators.feeds import recorded_before
from dimhistory.operators.skew import repartition_by_key, bloom_filter_by_keys
from dimhistory.plans.actors.loads import (
    HISTORY_FROM,
    build_snapshots_from_feed,
    write_actors,
)
from dimhistory.plans.facts import read_for_load
from dimhistory.plans.tables import get_actor_history_table
from dimhistory.sources.frames import conform_to_schema
from dimhistory.sources.inputs import ACTOR_FILMS
from dimhistory.sources.table import Table


def actors_late_credit_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_load_at: str = FIRST_LOAD_AT,
    last_year: int = BACKFILL_YEAR,
) -> DataFrame:
    """Apply late-arriving credits to ``actors`` and report the snapshots whose film arrays changed.

    A missing table is first built through ``last_year`` from the rows recorded before ``first_load_at``.
    An imported table is rejected because it cannot be rebuilt from the feed. Actors with later records are
    rebuilt and compared by checksum to avoid shuffling stored arrays. Only years with changed rows are
    rewritten, and ``actors_scd`` is rolled back to before those years so the next refresh reloads them.

    The result matches a full rebuild. Snapshots are reported as added, revised, or removed (when a correction
    moved the actor's debut to a later year). Name-only changes are written but not reported.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    actors, in_initial_load = Table(warehouse_dir, ACTORS), recorded_before(
        CREDIT_FEED, first_load_at
    )
    if actors.imported_partitions():
        raise ConstraintViolation(
            f"{ACTORS.name} was imported, so the feed cannot restate it"
        )
    feed = read_for_load(warehouse_dir, data_dir, ACTOR_FILMS, CREDIT_FEED)
    if not actors.exists():
        actors = write_actors(
            warehouse_dir, feed.filter(in_initial_load), FIRST_YEAR, last_year
        )

    affected_keys = materialize(
        feed.filter(~in_initial_load).select(*ACTOR_MODEL.keys).distinct()
    )
    records, stored = (
        bloom_filter_by_keys(df, affected_keys, ACTOR_MODEL.keys)
        for df in (feed, actors.read())
    )
    start_year = actors.recall(HISTORY_FROM)
    end_year = max(actors.partitions(), default=last_year)
    rebuilt = conform_to_schema(
        build_snapshots_from_feed(records, start_year, end_year), ACTORS.columns
    )

    old = F.col("old")
    new = F.col("new")
    row_count = stored.count()
    fingerprints = _fingerprint_snapshots(stored, "old"), _fingerprint_snapshots(
        rebuilt, "new"
    )
    before, after = (
        repartition_by_key(df, ACTORS.key, row_count) for df in fingerprints
    )
    compared = before.join(after, list(ACTORS.key), "full_outer")
    changes = materialize(compared.filter(~old.eqNullSafe(new)))
    if changed_years := changes.agg(F.collect_set("current_year")).first()[0]:
        unaffected = bloom_filter_by_keys(
            actors.read(changed_years), affected_keys, ACTOR_MODEL.keys, invert=True
        )
        # Roll back the history first, so a rerun still detects the changes if the job fails between the two writes.
        get_actor_history_table(warehouse_dir).roll_back(min(changed_years) - 1)
        actors.replace_partitions(
            unaffected.unionByName(
                rebuilt.filter(F.col("current_year").isin(changed_years))
            ),
            changed_years,
        )

    return changes.filter(~old["checksum"].eqNullSafe(new["checksum"])).select(
        *ACTORS.key,
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("revised")
        .alias("outcome"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in ("film_count", "class")
        ),
    )


def _fingerprint_snapshots(snapshots: DataFrame, alias: str) -> DataFrame:
    """Pack each snapshot's values into a struct named ``alias``, replacing the film array with a checksum."""
    # xxhash64 skips nulls, so without the null flags a null rating with 0 votes would collide with the reverse.
    checksum = F.xxhash64(
        "films", F.transform("films.rating", lambda rating: rating.isNull())
    )
    fingerprint = F.struct(
        checksum.alias("checksum"),
        F.array_size("films").alias("film_count"),
        F.col("quality_class").alias("class"),
        "actor",
        "avg_rating",
        "is_active",
    )
    return snapshots.select(*ACTORS.key, fingerprint.alias(alias))
