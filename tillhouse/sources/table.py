"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place exposes partial writes and loses the table if the job fails. Instead, Spark writes
every batch to a new folder, and a small versioned JSON manifest then lists the folders that make up the table:

    <table>/write_id=append-3f2a.../year=2024/month=3/day=7/part-....parquet
    <table>/_commits/000000000042.json

Readers only see folders listed in a manifest. A failed job therefore changes nothing, earlier versions stay
readable, and a job's progress is committed atomically with its data. Manifests list folders rather than files, so
their size does not grow with a load's row count. A table supports one writer at a time.
"""

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.times import DATE_PARTITION_COLUMNS, partition_date
from tillhouse.operators.day_plan import TASK_COLUMN
from tillhouse.operators.relational import semi_join
from tillhouse.sources.files import Directory, Journal

_DAY_PARTITION_PATTERN = re.compile(r"year=(\d+)/month=(\d+)/day=(\d+)")
# Enough shuffle partitions for most days to get their own. AQE coalesces small partitions and splits skewed ones.
_DAY_BUCKETS = 1000
# After a load, a partition is compacted once it contains files from this many writes.
COMPACTION_WRITE_THRESHOLD = 4
KEY_BUCKETS = 8
# Full refresh thresholds: the minimum fraction of days and rows changed, and the minimum number of changed rows.
SWEEPING_SHARE, SWEEPING_ROWS = 0.2, 10_000
# Parquet v2 supports dictionary encoding for wide decimals and delta encoding for ascending numbers and timestamps.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# A date, a hash bucket number, or None for an unpartitioned table.
type Partition = date | int | None


class SchemaChangeError(ValueError):
    """A write would change the type of an existing column."""


class Folder(NamedTuple):
    """The data files produced by one write in one partition."""

    write_id: str
    partition: Partition

    @property
    def path(self) -> str:
        match self.partition:
            case date(year=year, month=month, day=day):
                return f"write_id={self.write_id}/year={year}/month={month}/day={day}"
            case int(bucket):
                return f"write_id={self.write_id}/bucket={bucket}"
        return f"write_id={self.write_id}"

    @classmethod
    def at(cls, path: str) -> "Folder":
        write_id, _, partition = path.removeprefix("write_id=").partition("/")
        if not partition:
            return cls(write_id, None)
        if partition.startswith("bucket="):
            return cls(write_id, int(partition.removeprefix("bucket=")))
        match = _DAY_PARTITION_PATTERN.fullmatch(partition)
        if not match:
            raise ValueError(
                f"every row of a daily table needs a year, month and day; got {partition}"
            )
        return cls(write_id, date(*map(int, match.groups())))


class Table:
    """A versioned table, optionally partitioned by year, month and day (`daily`) or by key hash (`bucketed_by`)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        daily: bool = False,
        bucketed_by: Sequence[str] = (),
        kept_apart: str | None = None,
        buckets: int = KEY_BUCKETS,
        indexed_by: Sequence[tuple[str, ...]] = (),
        crowded_writes: int = COMPACTION_WRITE_THRESHOLD,
        layout: str | None = None,
    ):
        """Rows flagged by the `kept_apart` column go to separate buckets. `indexed_by` lists the `key_index` keys.

        `layout` is the table's initial schema as a DDL string, available even before the first commit.
        """
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.daily = daily
        self.bucketed_by = bucketed_by
        self.partition_columns = (
            DATE_PARTITION_COLUMNS if daily else ("bucket",) if bucketed_by else ()
        )
        self.indexed_by = indexed_by
        self.crowded_writes = crowded_writes
        self.journal = Journal(spark, f"{self.path}/_commits")
        self._kept_apart = kept_apart
        self._first_buckets = buckets
        self._layout = layout

    @cached_property
    def buckets(self) -> int:
        """The number of hash buckets. Fixed by the first commit, regardless of what later sessions configure."""
        first_manifest = self.journal.read(1) if self.journal.last_number() else {}
        return first_manifest.get("buckets", self._first_buckets)

    def latest(self) -> "Snapshot":
        return self.at(self.journal.last_number())

    def at(self, version: int) -> "Snapshot":
        if version == 0:
            return Snapshot(
                self, StructType.fromDDL(self._layout) if self._layout else StructType()
            )
        commit = self.journal.read(version)
        commit.pop("buckets", None)
        commit |= {
            "schema": StructType.fromJson(commit["schema"]),
            "folders": frozenset(map(Folder.at, commit["folders"])),
        }
        return Snapshot(self, **commit)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        return self.latest().read(days)

    def append(self, rows: DataFrame, **commit_kwargs) -> "Snapshot":
        return self.latest().commit("append", rows, **commit_kwargs)

    def overwrite(
        self, rows: DataFrame, days: Collection[date] | None = None, **commit_kwargs
    ) -> "Snapshot":
        """Replace the whole table, or only the partitions in `days`, with `rows`."""
        snapshot = self.latest()
        return snapshot.commit(
            "overwrite", rows, replacing=snapshot.folders_of(days), **commit_kwargs
        )

    def partition(self) -> Column:
        """Return an expression for each row's `Folder.partition` value."""
        if not self.bucketed_by:
            return partition_date() if self.daily else F.lit(None).cast("date")
        use_separate_bucket = (
            F.col(self._kept_apart) if self._kept_apart else F.lit(False)
        )
        return self._key_bucket() + F.when(use_separate_bucket, self.buckets).otherwise(
            0
        )

    def buckets_of(self, keys: DataFrame) -> set[int] | None:
        """Return the buckets that may contain `keys`, or None if the table is not bucketed by those columns."""
        if not self.bucketed_by or not set(self.bucketed_by) <= set(keys.columns):
            return None
        buckets = {
            bucket for (bucket,) in keys.select(self._key_bucket()).distinct().collect()
        }
        return buckets | {bucket + self.buckets for bucket in buckets}

    def balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance `rows` so that a small partition produces one file and a skewed one is split across tasks."""
        if TASK_COLUMN in rows.columns:
            return rows
        if self.daily:
            return rows.hint("rebalance", _DAY_BUCKETS, *DATE_PARTITION_COLUMNS)
        return self._with_bucket(rows).hint("rebalance", *self.partition_columns)

    def write(self, operation: str, rows: DataFrame) -> frozenset[Folder]:
        """Write `rows` without committing them, and return the new folders."""
        write_id = f"{operation}-{uuid4().hex[:16]}"
        writer = (
            self._with_bucket(rows)
            .drop(TASK_COLUMN)
            .write.options(**COMPACT_PARQUET_OPTIONS)
            .partitionBy(*self.partition_columns)
        )
        writer.parquet(f"{self.path}/{Folder(write_id, None).path}")
        return self.written_folders(write_id)

    def written_folders(self, write_id: str = "*") -> frozenset[Folder]:
        """List the data folders on the file system, including those not referenced by any table version."""
        pattern = "/".join(
            [f"write_id={write_id}", *(f"{name}=*" for name in self.partition_columns)]
        )
        return frozenset(map(Folder.at, Directory(self.spark, self.path).glob(pattern)))

    def _key_bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucketed_by), self.buckets).cast("int")

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", self.partition()) if self.bucketed_by else rows


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. Version 0 is the empty table before its first commit.

    `rows_version` is the last version with a data change, `progress` tracks the writer's position in its
    inputs, and `metrics` holds the counts reported by this commit.
    """

    table: Table
    schema: StructType
    version: int = 0
    rows_version: int = 0
    operation: str | None = None
    committed_at: str | None = None
    folders: frozenset[Folder] = frozenset()
    progress: dict = field(default_factory=dict)
    metrics: dict = field(default_factory=dict)
    _listed: dict[frozenset[Folder], DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def days(self) -> set[date]:
        return {folder.partition for folder in self.folders}

    def folders_of(self, partitions: Collection[Partition] | None) -> frozenset[Folder]:
        return (
            self.folders
            if partitions is None
            else frozenset(f for f in self.folders if f.partition in partitions)
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read this version. If `partitions` is given, all others are pruned before file listing."""
        return self.scan(self.folders_of(partitions)).drop("write_id")

    def matching(self, keys: DataFrame) -> DataFrame:
        """Semi-join this version with `keys`, reading only the buckets that may contain matches."""
        return semi_join(self.read(self.table.buckets_of(keys)), keys)

    def scan(self, folders: Iterable[Folder]) -> DataFrame:
        """Read `folders` using this version's schema, including each row's `write_id`."""
        folders = frozenset(folders)
        schema = StructType(list(self.schema)).add("write_id", "string")
        if not folders:
            return create_empty_df(self.table.spark, schema)
        if folders not in self._listed:
            reader = self.table.spark.read.schema(schema).option(
                "basePath", self.table.path
            )
            paths = sorted(f"{self.table.path}/{folder.path}" for folder in folders)
            self._listed[folders] = reader.parquet(*paths).to(schema)
        return self._listed[folders]

    def since(self, version: int) -> "Changes":
        """Return the changes from `version` to this snapshot. `version` may be newer than this snapshot."""
        if self.rows_version <= version <= self.version:
            return Changes(self, frozenset(), frozenset())
        base_folders = self.table.at(version).folders
        return Changes(
            self, added=self.folders - base_folders, removed=base_folders - self.folders
        )

    def draft(self, operation: str, rows: DataFrame) -> "Snapshot":
        """Stage `rows` for a later `commit`, and return them as a snapshot that is not visible to table readers."""
        schema = _merge_schemas(self.schema, rows.drop(TASK_COLUMN).schema)
        return Snapshot(
            self.table,
            schema,
            folders=self.table.write(operation, self.table.balanced(rows)),
        )

    def commit(
        self,
        operation: str,
        rows: DataFrame | None = None,
        *,
        draft: "Snapshot | None" = None,
        replacing: Iterable[Folder] = (),
        progress: dict | None = None,
        metrics: dict | None = None,
        layout_only: bool = False,
    ) -> "Snapshot":
        """Commit the next version, adding `rows` and a staged `draft` and removing the folders in `replacing`.

        New columns are merged into the schema and read as null in existing rows. No-op commits are skipped.
        `layout_only` marks a rewrite with no data change: `rows` are the replaced rows, already partitioned for output.
        Raises `FileExistsError` if a concurrent writer committed that version first.
        """
        schema, folders = self.schema, self.folders - frozenset(replacing)
        if draft and draft.folders:
            schema, folders = (
                _merge_schemas(schema, draft.schema),
                folders | draft.folders,
            )
        if rows is not None:
            schema = _merge_schemas(schema, rows.drop(TASK_COLUMN).schema)
            folders |= self.table.write(
                operation, rows if layout_only else self.table.balanced(rows)
            )
        progress = self.progress | (progress or {})
        if self.exists and (schema, folders, progress) == (
            self.schema,
            self.folders,
            self.progress,
        ):
            return self
        version = self.version + 1
        manifest = {
            "version": version,
            "rows_version": (
                self.rows_version if layout_only or folders == self.folders else version
            ),
            "operation": operation,
            "committed_at": datetime.now(UTC).isoformat(),
            "progress": progress,
            "metrics": metrics or {},
            "schema": schema.jsonValue(),
            "buckets": self.table.buckets,
            "folders": sorted(folder.path for folder in folders),
        }
        self.table.journal.write(version, manifest)
        return self.table.at(version)


@dataclass(frozen=True)
class Changes:
    """The folders added and removed between a base version and `current`. Falsy if no data changed."""

    current: Snapshot
    added: frozenset[Folder]
    removed: frozenset[Folder]

    def __bool__(self) -> bool:
        return bool(self.added or self.removed)

    @property
    def days(self) -> set[date]:
        return {folder.partition for folder in self.added | self.removed}

    def on(self, days: Collection[date]) -> "Changes":
        """Filter these changes to the partitions in `days`."""
        added, removed = (
            frozenset(f for f in group if f.partition in days)
            for group in (self.added, self.removed)
        )
        return Changes(self.current, added, removed)

    def written_rows(self) -> DataFrame:
        """Return all inserted or updated rows, plus any unchanged rows rewritten into a new folder."""
        return self.current.scan(self.added).drop("write_id")

    def signed_rows(self) -> DataFrame:
        """Return rows from added folders with `weight` 1 and rows from removed folders with `weight` -1."""
        added_rows = self.current.scan(self.added).withColumn("weight", F.lit(1))
        removed_rows = self.current.scan(self.removed).withColumn("weight", F.lit(-1))
        return added_rows.union(removed_rows).drop("write_id")

    def delta(self, *columns: str) -> DataFrame:
        """Return the net row count change as `weight`, grouped by `columns`. Groups that net to zero are omitted."""
        net_changes = (
            self.signed_rows().groupBy(*columns).agg(F.sum("weight").alias("weight"))
        )
        return net_changes.where(F.col("weight") != 0)


def should_full_refresh(*changes: Changes) -> bool:
    """Return whether the changes are large enough that an incremental update costs more than a full refresh."""
    if sum(len(diff.days) for diff in changes) < SWEEPING_SHARE * sum(
        len(diff.current.days) for diff in changes
    ):
        return False
    row_count = sum(diff.signed_rows().count() for diff in changes)
    return row_count >= SWEEPING_ROWS and row_count >= SWEEPING_SHARE * sum(
        diff.current.read().count() for diff in changes
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer prune it from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


def collect_day_partitions(rows: DataFrame) -> set[date]:
    """Return the distinct day partitions of `rows`. Only one value per day is collected to the driver."""
    return {day for (day,) in rows.select(partition_date()).distinct().collect()}


def count_rows_by_day(rows: DataFrame) -> dict[date, int]:
    """Return the row count for each day partition."""
    return dict(rows.groupBy(partition_date()).count().collect())


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    existing_types = {
        column.name.lower(): column.dataType.simpleString() for column in existing
    }
    merged_schema = StructType(list(existing))
    for column in incoming.toNullable():
        old_type = existing_types.get(column.name.lower())
        new_type = column.dataType.simpleString()
        if old_type is None:
            merged_schema.add(column.name, column.dataType)
        elif old_type != new_type:
            raise SchemaChangeError(
                f"column {column.name} is stored as {old_type} and cannot become {new_type}"
            )
    return merged_schema
