"""Run vectorized functions in Spark's Python workers on size-bounded slices of Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dimhistory.folders import new_checkpoint_folder, unique_name
from dimhistory.llm.frames import with_struct_fields

PACKAGE_NAME = __package__.partition(".")[0]
SLICE_SIZE = 2**20

_library_shipped_to = WeakSet()


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    inputs: Sequence[Column],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema``, computed by calling ``func`` with one Arrow array per input column.

    The first input must be a string or array column. Each call receives about ``slice_size`` bytes or
    elements of it, and rows are never split across calls.
    """
    ship_library(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0), slice_size):
                results = func(*batch[row_slice].flatten())
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    return with_struct_fields(
        df,
        udf(
            F.struct(
                *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
            )
        ),
    )


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive row slices, each with at most ``slice_size`` bytes or elements excluding its first row.

    After each slice, unused memory in Arrow's pool is released to the operating system.
    """
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // slice_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    ):
        yield slice(start, end)
        pa.default_memory_pool().release_unused()


def distribute_file(spark: SparkSession, content: bytes) -> str:
    """Distribute a file to all current and future executors, and return the name to pass to ``SparkFiles.get``."""
    name = unique_name()
    spark.sparkContext.addFile(_write_shared_file(spark, name, content))
    return name


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the Python workers, even if it is installed only on the submitting machine."""
    if spark.sparkContext in _library_shipped_to:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path, source in _iter_source_files(files(PACKAGE_NAME), PACKAGE_NAME):
            archive.writestr(path, source)
    spark.sparkContext.addPyFile(
        _write_shared_file(spark, f"{unique_name()}.zip", zip_buffer.getvalue())
    )
    _library_shipped_to.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    folder = new_checkpoint_folder(spark)
    folder.publish_bytes(name, content)
    return (folder / name).uri()
