"""Extract clean facts from raw feeds, the first step of most jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import Folder
from dimhistory.models import CREDIT_FEED, SEASON_FEED
from dimhistory.operators.feeds import get_current_facts, is_complete
from dimhistory.plans.erased import exclude_erased_actors
from dimhistory.sources.inputs import ACTOR_FILMS, PLAYER_SEASONS, InputTable
from dimhistory.sources.table import Table
from dimhistory.specs import FeedSpec, TableSpec


def season_facts(
    spark: SparkSession, data_dir: str, *payload_columns: str
) -> DataFrame:
    """Return one row per player and season played, with the requested columns."""
    return get_current_facts(
        PLAYER_SEASONS.read(spark, data_dir), SEASON_FEED, payload_columns
    )


def read_film_credits(
    spark: SparkSession, data_dir: str, *payload_columns: str
) -> DataFrame:
    """Return one row per actor and film, with the film's year and the requested columns."""
    return get_current_facts(
        ACTOR_FILMS.read(spark, data_dir), CREDIT_FEED, payload_columns
    )


def get_quarantine_table(warehouse: Folder, source: InputTable) -> Table:
    """Return the quarantine table for feed rows that are missing a key value or their period."""
    return Table(warehouse, TableSpec(f"{source.name}_incomplete", source.columns))


def read_for_load(
    warehouse: Folder, data_dir: str, source: InputTable, spec: FeedSpec
) -> DataFrame:
    """Return the complete rows of a feed and quarantine the rest, so no row is silently dropped.

    If the previously processed files are unchanged, only newer files are scanned for incomplete rows.
    Erased actors are excluded from both the result and the quarantine table.
    """
    feed = source.read(warehouse.spark, data_dir)
    quarantine = get_quarantine_table(warehouse, source)
    incomplete = feed.filter(~is_complete(spec))
    watermark = quarantine.recall("newest_file")

    files = warehouse.spark.read.format("binaryFile").load(source.path(data_dir))
    mtime = F.unix_millis("modificationTime")
    metadata_hash = F.xxhash64("path", "length", "modificationTime")
    latest_mtime, all_files_hash, seen_files_hash = files.agg(
        F.max(mtime),
        F.bit_xor(metadata_hash),
        F.bit_xor(F.when(mtime <= watermark, metadata_hash)),
    ).first()
    if watermark is None or seen_files_hash != quarantine.recall("files"):
        quarantine.replace(
            exclude_erased_actors(warehouse, incomplete),
            newest_file=latest_mtime,
            files=all_files_hash,
        )
    elif latest_mtime > watermark:
        is_new = F.unix_millis("_metadata.file_modification_time") > watermark
        quarantine.append(
            exclude_erased_actors(warehouse, incomplete.filter(is_new)),
            newest_file=latest_mtime,
            files=all_files_hash,
        )
    return exclude_erased_actors(warehouse, feed.filter(is_complete(spec)))
