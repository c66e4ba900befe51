"""Tests for stored tables: schema enforcement, constraint validation and atomic writes."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from dimhistory import Scd2Spec, TableSpec
from dimhistory.folders import (
    CHECKPOINT_DIR_SETTING,
    Folder,
    materialize,
    get_checkpoint_dir,
)
from dimhistory.operators.constraints import ConstraintViolation
from dimhistory.operators.mutations import update_where, upsert
from dimhistory.sources.history_table import NOT_FINALIZED, HistoryTable
from dimhistory.sources.table import PeriodGapError, Table
from tests.support import (
    assert_same_rows,
    create_df,
    stop_before_publishing,
    collect_sorted_tuples,
)

GRADES = TableSpec(
    "grades",
    {
        "period": "int",
        "id": "string",
        "grade": "string",
        "marks": "array<struct<at:int,score:float>>",
    },
    key=("id", "period"),
    partition_by="period",
    labels={"grade": ("pass", "fail")},
)
GRADE_SCHEMA = (
    "period int, id string, grade string, marks array<struct<at:int,score:float>>"
)
STORED_ROWS = [(1, "a", "pass", [(1, 0.5)]), (2, "a", None, None), (2, "b", "fail", [])]

SCD2_SPEC = Scd2Spec(keys=("id",), period="period", tracked=("grade",))
VERSIONS = TableSpec(
    "versions",
    {
        "id": "string",
        "grade": "string",
        "start_period": "int",
        "end_period": "int",
        "loaded_period": "int",
    },
    key=("id", "start_period"),
)


@pytest.fixture
def table(spark, warehouse) -> Table:
    table = Table(warehouse, GRADES)
    table.replace(create_df(spark, GRADE_SCHEMA, STORED_ROWS))
    return table


@pytest.fixture(scope="module")
def snapshots(spark):
    grades_by_id = {"a": "AABBA", "b": "BBBBB"}
    rows = [
        (key, grade, period)
        for key, grades in grades_by_id.items()
        for period, grade in enumerate(grades, start=1)
    ]
    return create_df(spark, "id string, grade string, period int", rows)


@pytest.fixture
def history(warehouse, snapshots) -> HistoryTable:
    HistoryTable(warehouse, VERSIONS, SCD2_SPEC).load(snapshots, 1, 3)
    return HistoryTable(warehouse, VERSIONS, SCD2_SPEC)


def test_empty_table_preserves_nested_schema(table):
    table.create()
    assert collect_sorted_tuples(table.read()) == STORED_ROWS
    table.recreate()
    assert table.read().dtypes == list(GRADES.columns.items())
    assert table.read().isEmpty()


def test_append_resolves_columns_by_name_and_casts_types(spark, table):
    schema = "marks array<struct<at:bigint,score:double>>, extra int, grade string, id int, period string"
    table.append(create_df(spark, schema, [([(3, 1.0)], 0, "pass", 7, "3")]))
    assert collect_sorted_tuples(table.read()) == [
        *STORED_ROWS,
        (3, "7", "pass", [(3, 1.0)]),
    ]
    assert table.partitions() == [1, 2, 3]


def test_period_can_be_reloaded_but_not_skipped(table):
    assert [table.period_to_load(requested) for requested in (None, 2, 3)] == [3, 2, 3]
    with pytest.raises(PeriodGapError, match="needs period 3 before 4"):
        table.period_to_load(4)


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        ([(2, "c", "pass", None)] * 2, "repeated_key"),
        ([(2, None, "pass", None)], "null_key"),
        ([(None, "c", "pass", None)], "null"),
        ([(2, "c", "Pass", None)], "unknown_label"),
        ([(2, "c", "", None)], "unknown_label"),
    ],
)
def test_all_write_modes_reject_invalid_rows(spark, warehouse, table, rows, problem):
    new_table = Table(warehouse, GRADES.named("fresh"))
    for write in (
        table.replace,
        table.append,
        lambda df: table.replace_partitions(df, [2]),
        new_table.import_once,
    ):
        with pytest.raises(ConstraintViolation, match=problem):
            write(create_df(spark, GRADE_SCHEMA, rows))
    assert collect_sorted_tuples(table.read()) == STORED_ROWS
    assert not new_table.exists()


def test_stored_constraints_are_enforced_when_writer_omits_them(
    spark, warehouse, table
):
    unconstrained_writer = Table(
        warehouse, TableSpec(GRADES.name, GRADES.columns, partition_by="period")
    )
    assert Table.open(warehouse, GRADES.name).spec == GRADES
    for rows, problem in (
        ([(3, "c", "legend", None)] * 2, "unknown_label"),
        (STORED_ROWS * 2, "repeated_key"),
    ):
        for write in (unconstrained_writer.append, unconstrained_writer.replace):
            with pytest.raises(ConstraintViolation) as exc_info:
                write(create_df(spark, GRADE_SCHEMA, rows))
            assert exc_info.value.problem == problem


def test_writer_can_remove_only_its_own_folders(spark, warehouse, table):
    second_writer = Table(warehouse, GRADES)
    second_writer.replace_partitions(
        create_df(spark, GRADE_SCHEMA, STORED_ROWS[1:2]), [2]
    )
    second_writer.remove_own_replaced_folders()
    [replaced_folder] = second_writer.unused_folders()
    with pytest.raises(PermissionError):
        Folder(spark, replaced_folder).remove()
    table.remove_own_replaced_folders()
    assert (table.unused_folders(), collect_sorted_tuples(table.read())) == (
        [],
        STORED_ROWS[:2],
    )


def test_append_rejects_existing_key(spark, table):
    with pytest.raises(ConstraintViolation, match="repeated_key"):
        table.append(create_df(spark, GRADE_SCHEMA, [(2, "b", "pass", None)]))


def test_partition_overwrite_preserves_files_of_other_partitions(spark, table):
    files = table.read([1]).inputFiles()
    table.replace_partitions(
        create_df(spark, GRADE_SCHEMA, [(2, "c", "pass", None)]), [2]
    )
    assert collect_sorted_tuples(table.read(), "period", "id") == [(1, "a"), (2, "c")]
    assert table.read([1]).inputFiles() == files

    table.replace_partitions(create_df(spark, GRADE_SCHEMA, []), [2])
    assert table.partitions() == [1]
    with pytest.raises(ConstraintViolation, match="other partitions"):
        table.replace_partitions(create_df(spark, GRADE_SCHEMA, STORED_ROWS), [2])


def test_interrupted_write_leaves_table_unchanged(spark, warehouse, table):
    with stop_before_publishing(1):
        table.replace(create_df(spark, GRADE_SCHEMA, STORED_ROWS[:1]))
    reopened_table = Table(warehouse, GRADES)
    assert collect_sorted_tuples(reopened_table.read()) == STORED_ROWS

    [orphan_folder] = reopened_table.unused_folders()
    assert not any(orphan_folder in path for path in reopened_table.read().inputFiles())


def test_table_can_be_overwritten_from_itself(table):
    original_df = table.read()
    table.replace(
        update_where(original_df, F.col("grade") != "fail", {"grade": F.lit("fail")})
    )
    assert collect_sorted_tuples(table.read(), "period", "id", "grade") == [
        (1, "a", "fail"),
        (2, "a", None),
        (2, "b", "fail"),
    ]
    assert collect_sorted_tuples(original_df) == STORED_ROWS


def test_past_version_can_be_read_and_restored(table):
    table.recreate()
    assert (
        collect_sorted_tuples(table.read(version=table.past_version(1))) == STORED_ROWS
    )
    table.restore(table.past_version(1))
    assert (table.version().number, collect_sorted_tuples(table.read())) == (
        3,
        STORED_ROWS,
    )


def test_reader_sees_commit_from_another_writer(spark, warehouse, table):
    Table(warehouse, GRADES).append(
        create_df(spark, GRADE_SCHEMA, [(3, "a", None, None)])
    )
    assert table.partitions() == [1, 2, 3]


def test_add_column_is_metadata_only_and_defaults_to_null(spark, table):
    files = table.read().inputFiles()
    table.add_column("late", "boolean")
    version = table.version()
    table.add_column("late", "boolean")
    assert table.version() == version
    assert sorted(table.read().inputFiles()) == sorted(files)

    table.append(
        create_df(spark, f"late boolean, {GRADE_SCHEMA}", [(True, 3, "a", None, None)])
    )
    assert collect_sorted_tuples(table.read(), "period", "late") == [
        (1, None),
        (2, None),
        (2, None),
        (3, True),
    ]
    with pytest.raises(ValueError, match="already exists"):
        table.add_column("late", "int")


def test_warehouse_path_accepts_url_with_spaces(spark, tmp_path):
    table = Table(Folder(spark, f"file:{tmp_path}/team a/year=1/"), GRADES)
    table.replace(create_df(spark, GRADE_SCHEMA, STORED_ROWS))
    assert collect_sorted_tuples(table.read()) == STORED_ROWS


def test_published_file_is_never_overwritten(warehouse):
    warehouse.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        warehouse.publish_text("note", "second")
    assert warehouse.read_text("note") == "first"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in files
    )


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(spark)


def test_upsert_updates_only_listed_columns_on_match(spark):
    schema = "id int, name string, votes int"
    target_df = create_df(spark, schema, [(1, "kept", 10), (2, "old", 20)])
    delta_df = create_df(spark, schema, [(2, "new", None), (3, "added", 30)])
    merged_df = upsert(target_df, delta_df, ["id"], ["votes"], outcome="outcome")
    assert collect_sorted_tuples(merged_df) == [
        (1, "kept", 10, "kept"),
        (2, "old", None, "updated"),
        (3, "added", 30, "inserted"),
    ]
    assert_same_rows(
        upsert(merged_df.drop("outcome"), delta_df, ["id"], ["votes"]),
        merged_df.drop("outcome"),
    )


@pytest.mark.parametrize("delta", [[(2, 1), (2, 1)], [(None, 1)]])
def test_upsert_rejects_null_or_duplicate_keys(spark, delta):
    schema = "id int, votes int"
    with pytest.raises(SparkRuntimeException, match="null or repeated key"):
        upsert(
            create_df(spark, schema, [(1, 1)]),
            create_df(spark, schema, delta),
            ["id"],
            ["votes"],
        ).count()


def test_history_load_skips_loaded_periods_and_rejects_gaps(history, snapshots):
    version = history.table.version()
    assert history.load(snapshots, 2, 3) is False
    with pytest.raises(PeriodGapError):
        history.load(snapshots, 5, 5)
    assert history.table.version() == version

    assert history.load(snapshots, 1, 5) is True
    assert history.loaded_through() == 5
    expected = [
        ("a", "A", 1, 2, 2),
        ("a", "B", 3, 4, 4),
        ("a", "A", 5, 5, 5),
        ("b", "B", 1, 5, 5),
    ]
    assert_same_rows(history.read(), expected)


def test_history_load_does_not_read_or_rewrite_finalized_versions(history, snapshots):
    [finalized_file] = history.table.read([3]).inputFiles()
    # Deliberately corrupt the finalized file so that the load fails if it reads it.
    Path(finalized_file.removeprefix("file://")).write_bytes(b"not Parquet")
    history.load(snapshots, 4, 4)
    assert history.table.partitions() == [3, NOT_FINALIZED]
    assert history.table.read([3]).inputFiles() == [finalized_file]


def test_interrupted_catch_up_commits_no_periods(history, snapshots):
    original_rows = collect_sorted_tuples(history.read())
    with stop_before_publishing(1):
        history.load(snapshots, 4, 5)
    assert (history.loaded_through(), collect_sorted_tuples(history.read())) == (
        3,
        original_rows,
    )


def test_period_without_snapshots_is_marked_as_loaded(history, snapshots):
    history.load(snapshots.filter("false"), 4, 4)
    assert history.loaded_through() == 4


def test_periods_can_be_reloaded_after_rollback(history, snapshots):
    history.load(snapshots, 4, 5)
    loaded_rows = collect_sorted_tuples(history.read())
    history.roll_back(1)
    assert collect_sorted_tuples(history.read()) == [
        ("a", "A", 1, 1, 1),
        ("b", "B", 1, 1, 1),
    ]
    history.load(snapshots, 2, 5)
    assert collect_sorted_tuples(history.read()) == loaded_rows
