"""Compaction of the small files produced by frequent loads into fewer, larger files."""

from collections import Counter
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.day_plan import repartition_by_key
from tillhouse.sources.table import Folder, Partition, Snapshot, create_empty_df

TARGET_FILE_BYTES = 256 * 1024 * 1024

_OPERATION = "compact"


def get_folder_sizes(snapshot: Snapshot, folders: Iterable[Folder]) -> DataFrame:
    """Return the number of data `files` and their total `bytes` per `write_id` and `partition`, using only a file listing."""
    table = snapshot.table
    paths = [f"{table.path}/{folder.path}" for folder in folders]
    if not paths:
        return create_empty_df(
            table.spark, "write_id STRING, partition DATE, files BIGINT, bytes BIGINT"
        )
    files_df = (
        table.spark.read.format("binaryFile").option("basePath", table.path).load(paths)
    )
    partition = F.col("bucket") if table.bucketed_by else table.partition()
    return files_df.groupBy("write_id", partition.alias("partition")).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    snapshot: Snapshot,
    partitions: Collection[Partition] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> Snapshot:
    """Compact each partition's small files into files of about `target_bytes`, without changing any rows.

    Skips folders of large files and partitions that would not benefit from compaction. Readers see
    the old files until the new ones are committed.
    """
    candidates = _find_compaction_candidates(
        get_folder_sizes(snapshot, snapshot.folders_of(partitions)), target_bytes
    ).collect()
    if not candidates:
        return snapshot
    folders = [
        Folder(write_id, row.partition) for row in candidates for write_id in row.writes
    ]
    partition = snapshot.table.partition()
    existing_df = snapshot.scan(folders)
    target_file_counts = (
        F.when(partition.eqNullSafe(row.partition), row.wanted)
        for row in candidates
        if row.wanted > 1
    )
    # Hash each input file to one of its partition's output files, which is balanced and deterministic across retries.
    output_file = F.pmod(
        F.xxhash64("_metadata.file_path"), F.coalesce(*target_file_counts, F.lit(1))
    )
    # With more tasks than full-size output files, two files of the same partition rarely hash to the same task.
    min_tasks = 2 * sum(row.bytes for row in candidates) // target_bytes
    output_df = existing_df.withColumn("_file", output_file).drop("write_id")
    output_df = repartition_by_key(
        output_df, [partition, "_file"], existing_df.count(), min_tasks
    )
    return snapshot.commit(
        _OPERATION, output_df.drop("_file"), replacing=folders, layout_only=True
    )


def compact_fragmented_partitions(snapshot: Snapshot) -> Snapshot:
    """Compact the date partitions or buckets written by the last commit that contain files from too many loads.

    Runs no Spark job if there are none.
    """
    write_counts = Counter(
        folder.partition
        for folder in snapshot.folders
        if not folder.write_id.startswith(_OPERATION)
    )
    fragmented = {
        partition
        for partition, count in write_counts.items()
        if count >= snapshot.table.crowded_writes
    }
    to_compact = fragmented and fragmented & snapshot.since(snapshot.version - 1).days
    return compact(snapshot, to_compact) if to_compact else snapshot


def _find_compaction_candidates(sizes: DataFrame, target_bytes: int) -> DataFrame:
    """Return each partition with too many small files, their write IDs (`writes`) and the target file count (`wanted`)."""
    partition_stats = (
        sizes.where(F.col("bytes") < F.col("files") * (target_bytes // 2))
        .groupBy("partition")
        .agg(
            F.collect_list("write_id").alias("writes"),
            F.sum("files").alias("files"),
            F.sum("bytes").alias("bytes"),
        )
        .withColumn("wanted", F.ceil(F.col("bytes") / target_bytes))
    )
    is_compacted = (F.size("writes") == 1) & F.col("writes")[0].startswith(_OPERATION)
    return partition_stats.where((F.col("files") > F.col("wanted")) & ~is_compacted)
