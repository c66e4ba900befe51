"""Test helpers for building small DataFrames and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from itertools import count

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimhistory.catalog import Job, get_reference_sql
from dimhistory.folders import Folder
from dimhistory.sources.inputs import ALL_INPUTS, InputTable

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "FLOAT": "float",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash."""


def create_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return _sort_rows(
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    )


def run_sql(
    query: str, data_dir: str, inputs: Iterable[InputTable] = ALL_INPUTS
) -> tuple[list[tuple], list[tuple]]:
    """Run a DuckDB query over the input tables and return its (column name, Spark type) pairs and sorted rows."""
    with duckdb.connect() as conn:
        for source in inputs:
            path = source.path(data_dir)
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            conn.execute(f"CREATE VIEW {source.name} AS SELECT * FROM '{file_pattern}'")
        result = conn.execute(query)
        dtypes = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype)))
            for name, dtype, *_ in result.description
        ]
        return dtypes, _sort_rows(result.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    left, right = (
        collect_sorted_tuples(rows) if isinstance(rows, DataFrame) else _sort_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(left) == len(right)


def assert_matches_sql(
    result_df: DataFrame,
    job: Job,
    data_dir: str,
    inputs: Iterable[InputTable] = ALL_INPUTS,
) -> None:
    """Assert that the result's schema and rows match the job's reference SQL run in DuckDB."""
    expected_dtypes, expected_rows = run_sql(get_reference_sql(job), data_dir, inputs)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(result_df, expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stop_before_publishing(number: int):
    """Inject a crash just before the block publishes its ``number``-th table version, and assert that it raises."""
    original_publish = Folder.publish_text
    call_counter = count(1)

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        if next(call_counter) == number:
            raise SimulatedCrash("stopped on purpose")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Folder, "publish_text", publish_or_crash)
        yield


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def _sort_key(value) -> tuple:
    if isinstance(value, (tuple, list)):
        return True, [_sort_key(element) for element in value]
    return value is not None, value


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right
