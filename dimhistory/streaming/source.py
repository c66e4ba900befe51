"""A streaming source that reads an input table's Parquet files in place.

Spark's checkpoint tracks the processed files, so a later run resumes with those added since. Files
must be immutable. When file boundaries do not give the required batches, a micro-batch is passed
to the sink as *sub-batches*, each defined by a filter predicate, so no rows are copied.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import DataFrame

from dimhistory.folders import Folder
from dimhistory.sources.frames import to_schema_ddl
from dimhistory.sources.inputs import InputTable

# Takes a batch and an idempotency token that is stable across redeliveries of that batch.
BatchHandler = Callable[[DataFrame, str], None]

MIN_BATCHES = 3
MAX_BATCH_BYTES = 2**30
MAX_BATCH_ROWS = 50_000_000
QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class TableStream:
    """Streams the given ``columns`` of an input table, checkpointing progress in ``folder``.

    It stops after processing all available files, unless ``follow`` sets a trigger interval to poll for new ones.
    """

    folder: Folder
    data_dir: str
    source: InputTable
    columns: Iterable[str]
    follow: str | None = None

    def in_any_order(
        self,
        record_id: str,
        handler: BatchHandler,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> None:
        """Process size-limited batches of whole files. A single-file table is split by a hash of ``record_id``."""
        spark = self.folder.spark
        total_bytes = Folder(spark, self.source.path(self.data_dir)).size()
        num_splits = (
            MIN_BATCHES
            if len(self.source.read(spark, self.data_dir).inputFiles()) == 1
            else 1
        )
        predicates = [
            f"pmod(xxhash64({record_id}), {num_splits}) = {index}"
            for index in range(num_splits)
        ]
        bytes_per_trigger = (
            min(total_bytes // MIN_BATCHES, max_batch_bytes) or max_batch_bytes
        )
        self._run(handler, lambda _: predicates, maxBytesPerTrigger=bytes_per_trigger)

    def by_whole_periods(
        self, period: str, handler: BatchHandler, max_batch_rows: int = MAX_BATCH_ROWS
    ) -> None:
        """Process whole periods in ascending batches. Any file may hold any period, so new files are split together."""

        def plan_sub_batches(batch_df: DataFrame) -> list[str]:
            row_counts = sorted(batch_df.groupBy(period).count().dropna().collect())
            row_offsets = list(
                accumulate((count for _, count in row_counts), initial=0)
            )
            target_rows = min(row_offsets[-1] / MIN_BATCHES, max_batch_rows)
            groups = [
                list(group)
                for _, group in groupby(
                    range(len(row_counts)),
                    lambda index: row_offsets[index] // target_rows,
                )
            ]
            return [
                f"{period} BETWEEN {row_counts[group[0]][0]} AND {row_counts[group[-1]][0]}"
                for group in groups
            ]

        self._run(handler, plan_sub_batches)

    def _run(
        self,
        handler: BatchHandler,
        plan_sub_batches: Callable[[DataFrame], list[str]],
        **options,
    ) -> None:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            """Save the plan first, then checkpoint each sub-batch, so that a restart replays only the latest one."""
            batch_token = f"{batch_df.sparkSession.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)}/{batch_id}"
            progress_folder = self.folder / f"cuts/{batch_token}"
            progress_files = progress_folder.names()
            batch_df.persist()
            try:
                if "plan" not in progress_files:
                    progress_folder.publish_bytes(
                        "plan", json.dumps(plan_sub_batches(batch_df)).encode()
                    )
                for index, predicate in enumerate(
                    json.loads(progress_folder.read_text("plan"))
                ):
                    if f"done-{index}" not in progress_files:
                        handler(batch_df.filter(predicate), f"{batch_token}/{index}")
                        progress_folder.publish_bytes(f"done-{index}", b"")
            finally:
                batch_df.unpersist()

        spark = self.folder.spark
        path = self.source.path(self.data_dir)
        # Spark can only stream a single file through a glob pattern, and by default skips files over a week old.
        pattern = f"{path[:-1]}[{path[-1]}]" if Folder(spark, path).is_file() else path
        reader = spark.readStream.schema(to_schema_ddl(self.source.columns)).options(
            maxFileAge="36500d", **options
        )
        writer = (
            reader.parquet(pattern)
            .select(*self.columns)
            .writeStream.foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=self.follow)
            if self.follow
            else writer.trigger(availableNow=True)
        )
        writer.start(
            checkpointLocation=f"{self.folder.path}/checkpoint"
        ).awaitTermination()
