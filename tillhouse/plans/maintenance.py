"""Table maintenance: commit history, version diffs, replays and partition range scans."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import all_of, first_match
from tillhouse.functions.numbers import cast_decimals_to_double, total
from tillhouse.functions.text import canonical
from tillhouse.functions.times import (
    DATE_PARTITION_COLUMNS,
    days_between,
    partition_date,
)
from tillhouse.model.silver import POS_CLEANING, ColumnMapping
from tillhouse.operators.compaction import get_folder_sizes
from tillhouse.operators.key_index import get_index_table, get_indexed_version
from tillhouse.plans.backfill import load_raw_tables
from tillhouse.plans.lake import FACT_SALES, TABLES, Lake
from tillhouse.plans.silver import refresh_clean_table, replay_period
from tillhouse.plans.star import ArchiveStar
from tillhouse.sources.archive import Archive
from tillhouse.sources.feeds import POS
from tillhouse.sources.scratch import keeping_only_result
from tillhouse.sources.table import Folder, Snapshot

_COMMIT_LOG_SCHEMA = (
    "version BIGINT, operation STRING, committed_at TIMESTAMP, folders ARRAY<STRING>"
)


def get_commit_history(snapshot: Snapshot, commits: int = 5) -> DataFrame:
    """Return metrics for a table's most recent commits, along with its current version and active file count.

    `rows_written` and `rows_replaced` are counted from the data files, so they can verify that a compaction lost no
    rows. They are null once retention has deleted any of those files. An unwritten table yields one row for version 0.
    """
    table = snapshot.table
    base_version = snapshot.version - commits
    paths = [
        table.journal.path(version)
        for version in range(max(base_version, 1), snapshot.version + 1)
    ]
    reader = table.spark.read.schema(_COMMIT_LOG_SCHEMA)
    placeholder_rows = [(0, None, None, [])]
    commit_log = (
        reader.json(paths)
        if paths
        else table.spark.createDataFrame(placeholder_rows, _COMMIT_LOG_SCHEMA)
    )
    is_in_range = F.col("version").between(base_version + 1, snapshot.version)

    version_folders = commit_log.select(
        "version", F.explode("folders").alias("folder"), F.lit(1).alias("gain")
    )
    changes = version_folders.union(
        version_folders.select(F.col("version") + 1, "folder", F.lit(-1))
    ).where(is_in_range)
    changes = (
        changes.groupBy("version", "folder")
        .agg(F.sum("gain").alias("gain"))
        .where("gain != 0")
    )

    def sum_row_counts(sign: int) -> Column:
        row_count = F.when(F.col("gain") == sign, F.col("row_count")).otherwise(0)
        return F.when(F.every(row_count.isNotNull()), F.sum(row_count))

    (active_files,) = (
        get_folder_sizes(snapshot, snapshot.folders).select(total("files")).first()
    )
    return (
        commit_log.where(is_in_range)
        .join(
            changes.join(_count_rows_per_folder(snapshot, changes), "folder", "left"),
            "version",
            "left",
        )
        .groupBy("version", "operation", "committed_at")
        .agg(
            F.count_distinct(F.regexp_replace("folder", "^[^/]*", "")).alias(
                "partitions_changed"
            ),
            sum_row_counts(1).alias("rows_written"),
            sum_row_counts(-1).alias("rows_replaced"),
            F.lit(snapshot.version).cast("bigint").alias("current_version"),
            F.lit(active_files).cast("bigint").alias("active_files"),
        )
        .orderBy("version")
    )


def _count_rows_per_folder(snapshot: Snapshot, changes: DataFrame) -> DataFrame:
    """Return the `row_count` of each `folder` in `changes` that still exists, without reading any data columns."""
    requested = {
        Folder.at(path) for (path,) in changes.select("folder").distinct().collect()
    }
    existing = requested & snapshot.table.written_folders()
    folder_column = F.regexp_extract(
        "_metadata.file_path", ".*/(write_id=.*)/", 1
    ).alias("folder")
    counts = (
        snapshot.scan(existing)
        .groupBy(folder_column if existing else F.lit("").alias("folder"))
        .count()
    )
    folders = snapshot.table.spark.createDataFrame(
        [(folder.path,) for folder in existing], "folder STRING"
    )
    return folders.join(counts, "folder", "left").select(
        "folder", F.zeroifnull("count").alias("row_count")
    )


def diff_versions(
    older: Snapshot, newer: Snapshot, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys that were inserted, deleted or updated in `columns`, with their old and new values.

    Folders shared by both versions are not read.
    """
    weight = F.col("weight")
    values = {
        f"{side}_{name}": F.max(F.when(weight == sign, F.col(name)))
        for name in columns
        for side, sign in (("old", -1), ("new", 1))
    }
    is_unchanged = all_of(
        F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in columns
    )
    change_type = first_match(
        {"inserted": weight > 0, "deleted": weight < 0, "updated": ~is_unchanged}
    )
    return (
        newer.since(older.version)
        .signed_rows()
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("weight"),
            *(value.alias(name) for name, value in values.items()),
        )
        .select(*keys, change_type.alias("change_type"), *values)
        .where(F.col("change_type").isNotNull())
    )


def find_expired_folders(lake: Lake, table_name: str, kept_versions: int) -> list[str]:
    """List the folder paths of a table and its indexes that a retention job can delete.

    Retains the last `kept_versions`, the released version, and any version a downstream table has yet to consume.
    Call only while the table's writer is idle, because folders from an in-progress write are listed too.
    """
    table = lake.table(table_name)
    latest_version = table.latest().version
    consumed_versions = [
        lake.table(name).latest().progress.get(table_name, latest_version)
        for name in TABLES
    ]
    indexes = [get_index_table(table, key).latest() for key in table.indexed_by]
    consumed_versions += [
        get_indexed_version(index) for index in indexes if index.exists
    ]
    released_versions = [
        snapshot.version
        for name, snapshot in lake.released().items()
        if name == table_name
    ]
    min_version = max(
        min(
            latest_version,
            latest_version - kept_versions + 1,
            *consumed_versions,
            *released_versions,
        ),
        0,
    )
    referenced = {
        folder
        for version in range(min_version, latest_version + 1)
        for folder in table.at(version).folders
    }
    retained = {table: referenced} | {index.table: index.folders for index in indexes}
    return sorted(
        f"{tbl.path}/{folder.path}"
        for tbl in retained
        for folder in tbl.written_folders() - retained[tbl]
    )


def sales_compaction_report(before: Snapshot, after: Snapshot) -> DataFrame:
    """Report the sales fact's daily control totals after compaction, with file counts before and after."""
    report = (
        after.read()
        .groupBy(*DATE_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("invoice_id").alias("orders"),
            F.count_distinct("city").alias("cities"),
            F.sum("total_amount").alias("revenue"),
        )
        .withColumn("partition", partition_date())
    )
    for name, snapshot in (("files_before", before), ("files_after", after)):
        file_counts = (
            get_folder_sizes(snapshot, snapshot.folders)
            .groupBy("partition")
            .agg(F.sum("files").alias(name))
        )
        report = report.join(file_counts, "partition")
    return cast_decimals_to_double(report.drop("partition"))


def daily_sales_between(sales: Snapshot, first: date, last: date) -> DataFrame:
    """Aggregate lines, units and revenue by day and channel. Out-of-range partitions are pruned before file listing."""
    lines = sales.read(days_between(first, last))
    totals = lines.groupBy(*DATE_PARTITION_COLUMNS, "source_channel").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )
    return cast_decimals_to_double(totals)


@keeping_only_result
def scan_partition_range(
    spark: SparkSession,
    archive_dir: str,
    first: date = date(2024, 12, 20),
    last: date = date(2025, 1, 10),
) -> DataFrame:
    """Write the sales fact partitioned by day, then report daily sales from `first` to `last`."""
    snapshot = (
        Lake(spark)
        .table(FACT_SALES)
        .overwrite(ArchiveStar(Archive(spark, archive_dir)).sales_fact())
    )
    return daily_sales_between(snapshot, first, last)


@keeping_only_result
def replay_from_bronze(
    spark: SparkSession,
    archive_dir: str,
    first: date = date(2024, 10, 1),
    last: date = date(2024, 12, 31),
) -> DataFrame:
    """Report POS revenue by month and city after reprocessing a date range with uppercased city names."""
    lake = Lake(spark)
    load_raw_tables(lake, Archive(spark, archive_dir), [POS])
    refresh_clean_table(lake, POS_CLEANING)
    replayed = replay_period(
        lake,
        POS_CLEANING.corrected(city=ColumnMapping("store_city", canonical)),
        first,
        last,
    ).read()
    totals = replayed.groupBy("year", "month", "city").agg(
        F.count("*").alias("line_count"), F.sum("total_amount").alias("revenue")
    )
    return cast_decimals_to_double(totals)
