"""Repairs, restatements and schema changes for the stored player table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.folders import materialize, open_warehouse
from dimhistory.models import FIRST_LOAD_AT, PLAYER_MODEL, PLAYERS, SEASON_FEED
from dimhistory.operators.constraints import ConstraintViolation
from dimhistory.operators.cumulative import (
    cumulative_backfill,
    rebuild_missing_snapshots,
)
from dimhistory.operators.feeds import get_current_facts, recorded_before
from dimhistory.operators.history import find_covering_periods
from dimhistory.operators.mutations import update_where
from dimhistory.operators.periods import get_period_bounds
from dimhistory.operators.skew import broadcast_if_small, bloom_filter_by_keys
from dimhistory.plans.facts import read_for_load
from dimhistory.plans.players.loads import write_players
from dimhistory.plans.tables import (
    EXPIRED_THROUGH,
    ACTIVITY_FLAG_LAGS,
    open_players,
    get_player_history_table,
)
from dimhistory.sources.history_table import HistoryTable
from dimhistory.sources.inputs import PLAYER_SEASONS, PLAYER_SNAPSHOTS
from dimhistory.sources.table import Table

SNAPSHOT_KEY = list(PLAYERS.key)


def repair_activity(players: Table, history: HistoryTable) -> DataFrame:
    """Correct ``is_active`` where it disagrees with ``years_since_last_season`` and return the updated keys."""
    players.add_column("is_active", "boolean")
    has_played = F.col("years_since_last_season") == 0
    is_mismatched = has_played.isNotNull() & ~has_played.eqNullSafe(F.col("is_active"))
    mismatched_keys_df = players.read().filter(is_mismatched).select(*SNAPSHOT_KEY)
    if (seasons := _collect_seasons(mismatched_keys_df)) or players.recall(
        ACTIVITY_FLAG_LAGS
    ):
        repaired_df = update_where(
            players.read(seasons), is_mismatched, {"is_active": has_played}
        )
        _overwrite_seasons(
            players, history, repaired_df, seasons, **{ACTIVITY_FLAG_LAGS: False}
        )
    return mismatched_keys_df


def players_activity_repair(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Recompute ``is_active`` from ``years_since_last_season`` in a table whose flag lags by one season.

    If ``players`` does not exist, it is initialized from ``player_snapshots``. Rows with a null
    ``years_since_last_season`` keep their flag. Only seasons with an incorrect flag are rewritten, so a rerun
    writes nothing. An existing ``players_scd`` is rolled back so that the next refresh reloads those seasons.
    Returns the full table with a ``was_changed`` column.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    players = open_players(warehouse_dir, data_dir)
    changed_df = repair_activity(
        players, get_player_history_table(warehouse_dir)
    ).withColumn("changed", F.lit(True))
    flagged_df = players.read().join(
        broadcast_if_small(changed_df), SNAPSHOT_KEY, "left"
    )
    return flagged_df.select(
        *SNAPSHOT_KEY,
        "scoring_class",
        "years_since_last_season",
        F.array_size("season_stats.season").alias("history_size"),
        "is_active",
        F.col("changed").isNotNull().alias("was_changed"),
    )


def snapshot_add_column(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Import ``player_snapshots`` without its unreliable activity flag, then re-add it by schema evolution.

    Earlier seasons are stored in ``players`` without ``is_active``. Adding the column rewrites no
    files and leaves it null in those seasons. The latest season is appended with the flag derived
    from ``years_since_last_season``, as in subsequent loads. Returns the table.
    """
    source_df = PLAYER_SNAPSHOTS.read(spark, data_dir).drop("is_active")
    season = F.col("current_season")
    max_season = get_period_bounds(source_df, "current_season")[1]
    players = Table(
        open_warehouse(spark, warehouse),
        PLAYERS.with_any_labels().without_column("is_active"),
    )

    players.import_once(
        source_df.filter(season < max_season), **{ACTIVITY_FLAG_LAGS: True}
    )
    players.add_column("is_active", "boolean")
    if max_season not in players.partitions():
        latest_df = source_df.filter(season == max_season).withColumn(
            "is_active", F.col("years_since_last_season") == 0
        )
        players.append(latest_df, imported=True)
    return players.read().select(
        *SNAPSHOT_KEY, "scoring_class", "years_since_last_season", "is_active"
    )


def players_snapshot_gap_fill(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Insert the snapshots missing from ``players``, rebuilt from each player's adjacent rows.

    A player missing from the latest season would restart with an empty history on the next load, and
    any other gap splits their SCD2 history. If the table does not exist, it is initialized from
    ``player_snapshots``. A lagging activity flag is repaired first, so it has the same meaning in existing
    and new rows. Returns the inserted rows.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    players = open_players(warehouse_dir, data_dir)
    history = get_player_history_table(warehouse_dir)
    if players.recall(ACTIVITY_FLAG_LAGS):
        repair_activity(players, history)
    missing_df = materialize(
        _exclude_expired(
            rebuild_missing_snapshots(players.read(), PLAYER_MODEL), players
        )
    )
    if seasons := _collect_seasons(missing_df):
        history.roll_back(seasons[0] - 1)
        players.append(missing_df)
    return missing_df.select(
        *SNAPSHOT_KEY,
        F.array_size("season_stats").alias("history_size"),
        "scoring_class",
        "years_since_last_season",
        "is_active",
    )


def players_late_fact_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_load_at: str = FIRST_LOAD_AT,
    last_season: int = 2018,
) -> DataFrame:
    """Restate ``players`` with late-arriving records and report the changes.

    If the table does not exist, it is first built through ``last_season`` from the rows recorded before
    ``first_load_at``. An imported table is rejected because the feed cannot rebuild it. Players with a late
    record are rebuilt from that record's season onward. Only seasons with changed rows are rewritten,
    and ``players_scd`` is rolled back so that the next refresh reloads them. The result is equivalent to a
    full rebuild. Returns the snapshots that were added or whose history size, activity flag or class changed.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    players = Table(warehouse_dir, PLAYERS)
    is_on_time = recorded_before(SEASON_FEED, first_load_at)
    if players.imported_partitions():
        raise ConstraintViolation(
            f"{PLAYERS.name} was imported, so the feed cannot restate it"
        )
    feed_df = read_for_load(warehouse_dir, data_dir, PLAYER_SEASONS, SEASON_FEED)
    if not players.exists():
        players = write_players(warehouse_dir, feed_df.filter(is_on_time), last_season)

    end = max(players.partitions(), default=last_season)
    join_keys = ["player_name"]
    feed_df = feed_df.filter(F.col("season") <= end)
    affected_df = materialize(
        feed_df.filter(~is_on_time)
        .groupBy(*join_keys)
        .agg(F.min("season").alias("rebuild_from"))
    )
    rebuild_from_df = broadcast_if_small(affected_df)

    def filter_affected_snapshots(df: DataFrame) -> DataFrame:
        return (
            df.join(rebuild_from_df, join_keys)
            .filter("current_season >= rebuild_from")
            .select(*PLAYERS.columns)
        )

    facts_df = get_current_facts(
        bloom_filter_by_keys(feed_df, affected_df, join_keys),
        SEASON_FEED,
        PLAYER_MODEL.fact_columns,
    )
    rebuilt_df = cumulative_backfill(
        facts_df,
        PLAYER_MODEL,
        end=end,
        lagged=players.recall(ACTIVITY_FLAG_LAGS, False),
    )
    existing_df = filter_affected_snapshots(players.read())
    changed_df = materialize(
        _exclude_expired(
            filter_affected_snapshots(rebuilt_df).exceptAll(existing_df), players
        )
    )
    if seasons := _collect_seasons(changed_df):
        unchanged_df = players.read(seasons).join(
            broadcast_if_small(changed_df.select(*SNAPSHOT_KEY)),
            SNAPSHOT_KEY,
            "left_anti",
        )
        _overwrite_seasons(
            players,
            get_player_history_table(warehouse_dir),
            unchanged_df.unionByName(changed_df),
            seasons,
        )
    return _diff_snapshots(existing_df, changed_df)


def players_snapshot_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    recent_seasons: int = 4,
) -> DataFrame:
    """Expire old snapshots that are covered by a later one, to prevent quadratic growth of ``players``.

    Scoring class and activity are first saved to ``players_scd``, and the last ``recent_seasons`` seasons are
    always kept. If the table does not exist, it is initialized from ``player_snapshots``. Returns each original
    row's outcome (recent, expired or retained) and, for expired rows, the last season that covers them.
    """
    warehouse_dir = open_warehouse(spark, warehouse)
    players = open_players(warehouse_dir, data_dir)
    get_player_history_table(warehouse_dir).follow(players)

    is_old = (
        F.col("current_season") <= max(players.partitions(), default=0) - recent_seasons
    )
    outcome = (
        F.when(~is_old, "recent")
        .when(F.col("covered_by").isNotNull(), "expired")
        .otherwise("retained")
    )
    outcomes_df = find_covering_periods(players.read(), PLAYER_MODEL).select(
        *SNAPSHOT_KEY,
        outcome.alias("outcome"),
        F.when(is_old, F.col("covered_by")).alias("covered_by"),
    )
    outcomes_df = materialize(outcomes_df)
    expired_keys_df = outcomes_df.filter(F.col("outcome") == "expired").select(
        *SNAPSHOT_KEY
    )
    if seasons := _collect_seasons(expired_keys_df):
        retained_df = players.read(seasons).join(
            broadcast_if_small(expired_keys_df), SNAPSHOT_KEY, "left_anti"
        )
        expired_through = max(seasons[-1], players.recall(EXPIRED_THROUGH, seasons[-1]))
        players.replace_partitions(
            retained_df, seasons, **{EXPIRED_THROUGH: expired_through}
        )
    return outcomes_df


def _collect_seasons(snapshots_df: DataFrame) -> list[int]:
    return sorted(snapshots_df.agg(F.collect_set("current_season")).first()[0])


def _exclude_expired(snapshots_df: DataFrame, players: Table) -> DataFrame:
    expired_through = players.recall(EXPIRED_THROUGH)
    return (
        snapshots_df
        if expired_through is None
        else snapshots_df.filter(F.col("current_season") > expired_through)
    )


def _overwrite_seasons(
    players: Table,
    history: HistoryTable,
    df: DataFrame,
    seasons: list[int],
    **properties,
) -> None:
    """Overwrite season partitions after rolling back as much of their history as can be reloaded from snapshots."""
    if seasons:
        history.roll_back(
            max(seasons[0] - 1, players.recall(EXPIRED_THROUGH, seasons[0] - 1))
        )
    players.replace_partitions(df, seasons, **properties)


def _diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    def select_state(snapshots_df: DataFrame, prefix: str) -> DataFrame:
        state = F.struct(
            F.array_size("season_stats.season").alias(f"{prefix}_size"),
            F.col("is_active").alias(f"{prefix}_active"),
            F.col("scoring_class").alias(f"{prefix}_class"),
        )
        return snapshots_df.select(*SNAPSHOT_KEY, state.alias(prefix))

    joined_df = select_state(new_df, "new").join(
        select_state(old_df, "old"), SNAPSHOT_KEY, "left"
    )
    return joined_df.filter(~F.col("new").eqNullSafe(F.col("old"))).select(
        *SNAPSHOT_KEY,
        F.when(F.col("old").isNull(), "added").otherwise("revised").alias("outcome"),
        "old.*",
        "new.*",
    )
