"""Versioned Parquet tables that use the write-audit-publish pattern.

Spark stages the rows in a new folder. The key and label columns are read back and validated. Only
then is a small version file committed, listing the folders that now make up the table::

    <table>/data/write_id=<id>/<partition column>=<value>/part-*.parquet
    <table>/versions/0000000007.json

As a result, a rejected or interrupted write leaves the table unchanged, a job can overwrite the table
it reads, and unaffected partitions are never rewritten. Concurrent writers are not supported.

The version file also stores the key and label constraints, so they apply to every later writer.

A backfill can bucket consecutive periods into folders named ``period_band=<first period>``. Each period
can still be listed, read and replaced individually.
"""

import json
import logging
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.folders import Folder, unique_name
from dimhistory.operators.constraints import Constraints, ConstraintViolation
from dimhistory.sources.frames import conform_to_schema, create_empty_df, to_schema_ddl
from dimhistory.specs import TableSpec

log = logging.getLogger(__name__)

WRITE_ID = "write_id"
IMPORTED_PARTITIONS = "imported_partitions"
LAYOUT = "layout"
PERIOD_BUCKET = "period_band"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Dictionary indices are bit-packed across byte boundaries, which would stop zstd from matching repeated arrays.
BUCKET_WRITE_OPTIONS = {"parquet.enable.dictionary": False}

PartitionMap = dict[str, int | None]


class PeriodGapError(ValueError):
    """Raised when a load would skip a period."""

    def __init__(self, table_name: str, expected: int, requested: int):
        super().__init__(f"{table_name} needs period {expected} before {requested}")


@dataclass(frozen=True)
class EntityClusteredLayout:
    """A layout for multi-period snapshots that are already clustered by entity and are written without a sort.

    Periods before ``newest`` share files in buckets of ``band_periods`` periods. An entity's consecutive snapshots
    are then adjacent, so repeated data compresses well. The trade-off is that reading one period scans its bucket.
    """

    band_periods: int = 1
    newest: int = 0

    def band(self, period: Column) -> Column:
        """Return the first period of the bucket that contains ``period``."""
        return F.when(
            period < self.newest,
            period - F.pmod(period - self.newest, self.band_periods),
        ).otherwise(period)


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one published table version. ``parts`` maps its data folders to their partition values.

    A bucket folder is listed once per period, as ``<folder>#<period>#<number of periods written to it>``.
    """

    number: int
    columns: dict[str, str]
    parts: PartitionMap = field(default_factory=dict)
    properties: dict = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    labels: dict[str, list[str]] = field(default_factory=dict)
    partition_by: str | None = None

    @property
    def partitions(self) -> list[int]:
        return sorted(set(self.parts.values()) - {None})


class Table:
    """A versioned table stored in a warehouse folder.

    Extra keyword arguments to a write are table properties, such as load progress, and are
    published atomically with the rows.
    """

    def __init__(self, warehouse: Folder, spec: TableSpec):
        self.spec = spec
        self._spark = warehouse.spark
        self._data = warehouse / f"{spec.name}/data"
        self._versions = warehouse / f"{spec.name}/versions"
        self._current = self.past_version(0)
        self._written: dict[str, Folder] = {}

    @classmethod
    def open(cls, warehouse: Folder, name: str) -> Self:
        """Open a table by name, deriving its spec from the stored metadata."""
        table = cls(warehouse, TableSpec(name, {}))
        table.spec = table._declaration(table.version())
        return table

    def version(self) -> TableVersion:
        """Return the current version, or the empty version 0 if the table was never written."""
        cached_number = self._current.number
        if (
            cached_number == 0
            or (self._versions / _format_version_file_name(cached_number + 1)).exists()
        ):
            numbers = [
                int(name.removesuffix(".json"))
                for name in self._versions.names()
                if name.endswith(".json")
            ]
            self._current = self.past_version(max(numbers, default=0))
        return self._current

    def past_version(self, number: int) -> TableVersion:
        if number == 0:
            labels = {name: list(allowed) for name, allowed in self.spec.labels.items()}
            return TableVersion(
                0,
                dict(self.spec.columns),
                {},
                {},
                list(self.spec.key),
                labels,
                self.spec.partition_by,
            )
        return TableVersion(
            **json.loads(self._versions.read_text(_format_version_file_name(number)))
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def partitions(self) -> list[int]:
        """Return the values of the non-empty partitions in ascending order. Reads metadata only."""
        return self.version().partitions

    def imported_partitions(self) -> list[int]:
        """Return the partitions that contain imported rows, which cannot be rebuilt from a feed."""
        return self.recall(IMPORTED_PARTITIONS, [])

    def recall(self, name: str, default=None):
        """Return a table property of the current version, or ``default`` if it is not set."""
        return self.version().properties.get(name, default)

    def period_to_load(self, requested: int | None = None) -> int | None:
        """Return the requested period, defaulting to the one after the last partition, or None if there is neither.

        Raises ``PeriodGapError`` if the request would skip a period.
        """
        next_period = max((value + 1 for value in self.partitions()), default=None)
        if requested is None:
            return next_period
        if next_period is not None and requested > next_period:
            raise PeriodGapError(self.spec.name, next_period, requested)
        return requested

    def size(self, partition: int) -> int:
        """Return the size in bytes of the files that contain a partition."""
        return sum(
            (self._data / _parse_folder(part)).size()
            for part in _filter_partitions(self.version().parts, [partition])
        )

    def with_shared_files(self, partitions: Iterable[int | None]) -> set[int | None]:
        """Return ``partitions`` plus any others that must be rewritten so that no live file retains replaced rows."""
        parts = self.version().parts
        replaced = set(partitions)
        retained_counts = Counter(
            _parse_folder(part)
            for part, value in parts.items()
            if value not in replaced
        )
        return replaced | {
            value
            for part, value in parts.items()
            if retained_counts[_parse_folder(part)] < _parse_period_count(part)
        }

    def read(
        self,
        partitions: Iterable[int] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read all or selected partitions at a version (default: current). Later writes do not affect the result."""
        version = version or self.version()
        return self._scan(
            (
                version.parts
                if partitions is None
                else _filter_partitions(version.parts, partitions)
            ),
            version.columns,
        )

    def holds(self, df: DataFrame, partitions: Iterable[int] | None = None) -> bool:
        """Return whether all or selected partitions match ``df`` exactly. Compares checksums to avoid a shuffle."""
        checksum = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38)"))
        expected_df = conform_to_schema(df, self.version().columns)
        return (
            self.exists()
            and expected_df.agg(checksum).first()
            == self.read(partitions).agg(checksum).first()
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance multi-period rows so that each task writes one large file instead of a small file per period.

        Spark splits a skewed period across several tasks. Backfills skip this step: their data expands
        many times over after the last shuffle and would be expensive to shuffle again.
        """
        return (
            df.hint("rebalance", self.spec.partition_by)
            if self.spec.partition_by in self.spec.key
            else df
        )

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.recreate()

    def recreate(self) -> None:
        """Create or replace the table as an empty one with the declared schema and constraints."""
        self._publish(
            replace(self.past_version(0), number=self.version().number), {}, {}
        )

    def replace(
        self,
        df: DataFrame,
        *,
        layout: EntityClusteredLayout | None = None,
        **properties,
    ) -> None:
        """Create or overwrite the table with ``df``, using the declared schema. Stored constraints still apply.

        A ``layout`` also applies to later writes that replace multiple partitions.
        """
        base = self._emptied()
        staged = self._stage(df, base, layout)
        self._audit(staged, base)
        self._publish(
            base, staged, properties | ({LAYOUT: asdict(layout)} if layout else {})
        )

    def copy_from(self, df: DataFrame, **properties) -> None:
        """Like ``replace``, but for rows stored elsewhere. They are cheap to read twice, so are validated first."""
        base = self._emptied()
        Constraints(self._declaration(base)).require_valid(
            conform_to_schema(df, base.columns)
        )
        staged = self._stage(self.clustered(df), base)
        self._publish(base, staged, properties | _build_import_properties(base, staged))

    def import_once(self, df: DataFrame, **properties) -> None:
        """Initialize the table from rows stored elsewhere if it does not exist."""
        if not self.exists():
            self.copy_from(df, **properties)

    def append(self, df: DataFrame, *, imported: bool = False, **properties) -> None:
        """Insert rows, matching columns by name and casting them to the table's types."""
        base = self.version()
        staged = self._stage(df, base)
        overlapping_parts = (
            _filter_partitions(base.parts, staged.values())
            if self.spec.partition_by in base.key
            else base.parts
        )
        self._audit(overlapping_parts | staged, base)
        self._publish(
            base,
            base.parts | staged,
            properties | (_build_import_properties(base, staged) if imported else {}),
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[int | None], **properties
    ) -> None:
        """Atomically overwrite the given partitions. The primary key is validated within the new rows only."""
        base, replaced = self.version(), set(partitions)
        layout = base.properties.get(LAYOUT)
        staged = self._stage(
            df,
            base,
            EntityClusteredLayout(**layout) if layout and len(replaced) > 1 else None,
        )
        if unexpected_partitions := set(staged.values()) - replaced:
            raise ConstraintViolation(
                f"{self.spec.name}: rows for other partitions, {unexpected_partitions}"
            )
        self._audit(staged, base)
        retained_parts = {
            part: value for part, value in base.parts.items() if value not in replaced
        }
        self._publish(base, retained_parts | staged, properties)

    def add_column(self, name: str, dtype: str) -> None:
        """Add a column if it does not exist. It reads as null in existing rows; no data is rewritten."""
        base = self.version()
        if name not in base.columns:
            self._publish(
                replace(base, columns={**base.columns, name: dtype}), base.parts, {}
            )
        elif base.columns[name] != dtype:
            raise ValueError(
                f"{self.spec.name}.{name} already exists as {base.columns[name]}"
            )

    def restore(self, version: TableVersion) -> None:
        """Roll back to an earlier version. No data is rewritten."""
        if version != self.version():
            self._publish(
                replace(version, number=self.version().number), version.parts, {}
            )

    def unused_folders(self) -> list[str]:
        """List the folders left by replaced, rejected or incomplete writes, for a retention job to remove."""
        live_folders = set(map(_parse_folder, self.version().parts))
        live_writes = {folder.split("/")[0] for folder in live_folders}
        unused = set(self._data.names()) - live_writes
        for name in live_writes - live_folders:
            unused |= {
                f"{name}/{entry}"
                for entry in (self._data / name).names()
                if "=" in entry
            } - live_folders
        return [f"{self._data.path}/{name}" for name in sorted(unused)]

    def remove_own_replaced_folders(self) -> None:
        """Delete unused folders written by this instance. Past versions that reference them become unreadable."""
        for folder in self._written.keys() - set(
            map(_parse_folder, self.version().parts)
        ):
            self._written.pop(folder).remove()

    def _declaration(self, version: TableVersion) -> TableSpec:
        labels = {
            name: tuple(allowed)
            for name, allowed in version.labels.items()
            if name in version.columns
        }
        key = tuple(version.key) or self.spec.key
        partition_by = version.partition_by or self.spec.partition_by
        return TableSpec(self.spec.name, version.columns, key, partition_by, labels)

    def _emptied(self) -> TableVersion:
        declared = self.past_version(0)
        stored = self.version()
        labels = declared.labels | stored.labels
        return replace(
            declared,
            number=stored.number,
            key=stored.key or declared.key,
            labels=labels,
        )

    def _stage(
        self,
        df: DataFrame,
        base: TableVersion,
        layout: EntityClusteredLayout | None = None,
    ) -> PartitionMap:
        write_dir = f"{WRITE_ID}={unique_name()}"
        if layout and layout.band_periods > 1:
            return self._stage_bands(
                conform_to_schema(df, base.columns), write_dir, layout
            )
        folder = self._data / write_dir
        column = self.spec.partition_by
        write = folder.write_unsorted if layout else folder.write_rows
        write(conform_to_schema(df, base.columns), column)
        if column is None:
            self._written[write_dir] = folder
            return {write_dir: None}
        values = {
            entry: entry.removeprefix(f"{column}=")
            for entry in folder.names()
            if entry.startswith(f"{column}=")
        }
        self._written |= {f"{write_dir}/{entry}": folder / entry for entry in values}
        if NULL_PARTITION in values.values() and column in base.key:
            raise ConstraintViolation(
                f"{self.spec.name}: null in the partition column {column}", "null_key"
            )
        return {
            f"{write_dir}/{entry}": None if value == NULL_PARTITION else int(value)
            for entry, value in values.items()
        }

    def _stage_bands(
        self, df: DataFrame, write_dir: str, layout: EntityClusteredLayout
    ) -> PartitionMap:
        folder = self._data / write_dir
        column = self.spec.partition_by
        folder.write_unsorted(
            df.withColumn(PERIOD_BUCKET, layout.band(F.col(column))),
            PERIOD_BUCKET,
            **BUCKET_WRITE_OPTIONS,
        )
        self._written |= {
            f"{write_dir}/{entry}": folder / entry
            for entry in folder.names()
            if entry.startswith(f"{PERIOD_BUCKET}=")
        }
        staged_df = self._spark.read.schema(
            df.select(column, F.col(column).alias(PERIOD_BUCKET)).schema
        ).parquet(folder.path)
        period_buckets = dict(
            staged_df.select(column, PERIOD_BUCKET).distinct().collect()
        )
        if None in period_buckets:
            raise ConstraintViolation(
                f"{self.spec.name}: null in the partition column {column}", "null_key"
            )
        period_counts = Counter(period_buckets.values())
        return {
            f"{write_dir}/{PERIOD_BUCKET}={bucket}#{period}#{period_counts[bucket]}": period
            for period, bucket in sorted(period_buckets.items())
        }

    def _audit(self, parts: PartitionMap, base: TableVersion) -> None:
        spec = self._declaration(base)
        if spec.key or spec.labels:
            Constraints(spec).require_valid(self._scan(parts, base.columns))

    def _publish(
        self, base: TableVersion, parts: PartitionMap, properties: dict
    ) -> None:
        version = replace(
            base,
            number=base.number + 1,
            parts=parts,
            properties=base.properties | properties,
        )
        self._versions.publish_text(
            _format_version_file_name(version.number),
            json.dumps(asdict(version), indent=1),
        )
        self._current = version
        log.info("published version %d of %s", version.number, self.spec.name)

    def _scan(self, parts: PartitionMap, columns: dict[str, str]) -> DataFrame:
        if not parts:
            return create_empty_df(self._spark, columns)
        unbucketed = []
        bucketed_by_write = defaultdict(dict)
        for part, value in parts.items():
            if part == _parse_folder(part):
                unbucketed.append(part)
            else:
                bucketed_by_write[part.split("/")[0]][part] = value
        scans = [self._scan_folders(unbucketed, columns)] if unbucketed else []
        # Filter each write separately, as its files may still contain periods that a later write has replaced.
        for write_parts in bucketed_by_write.values():
            df = self._scan_folders(
                sorted(set(map(_parse_folder, write_parts))), columns
            )
            scans.append(
                df.filter(F.col(self.spec.partition_by).isin(*write_parts.values()))
            )
        return reduce(DataFrame.union, scans)

    def _scan_folders(self, folders: list[str], columns: dict[str, str]) -> DataFrame:
        reader = self._spark.read.schema(to_schema_ddl({**columns, WRITE_ID: "string"}))
        df = reader.option("basePath", self._data.path).parquet(
            *(f"{self._data.path}/{name}" for name in folders)
        )
        return df.selectExpr(*(f"`{name}`" for name in columns))


def _parse_folder(part: str) -> str:
    return part.split("#")[0]


def _parse_period_count(part: str) -> int:
    return 1 if part == _parse_folder(part) else int(part.split("#")[-1])


def _format_version_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _build_import_properties(base: TableVersion, staged: PartitionMap) -> dict:
    return {
        IMPORTED_PARTITIONS: sorted(
            {*base.properties.get(IMPORTED_PARTITIONS, []), *staged.values()} - {None}
        )
    }


def _filter_partitions(
    parts: PartitionMap, partitions: Iterable[int | None]
) -> PartitionMap:
    selected = set(partitions)
    return {part: value for part, value in parts.items() if value in selected}
