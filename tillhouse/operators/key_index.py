"""Secondary index for finding the day partitions that contain a key without scanning a daily table.

An index is a regular narrow table of (key, day, row count), bucketed by key. The table's writer appends the net
row count changes of each load. Readers fall back to the data folders for loads that are not yet indexed, so a
stale or missing index affects performance but never correctness.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import partition_date
from tillhouse.operators.compaction import compact_fragmented_partitions
from tillhouse.operators.day_plan import mark_partitioned
from tillhouse.operators.relational import semi_join, union_all
from tillhouse.sources.table import KEY_BUCKETS, Changes, Snapshot, Table


def get_index_table(table: Table, key: Sequence[str]) -> Table:
    return Table(
        table.spark,
        f"{table.path}/index_by_{'_'.join(key)}",
        bucketed_by=key,
        buckets=table.buckets,
    )


def get_indexed_version(index: Snapshot) -> int:
    return index.progress.get("indexed_version", 0)


def update_index(snapshot: Snapshot, key: Sequence[str]) -> None:
    index = get_index_table(snapshot.table, key).latest()
    if unindexed_changes := snapshot.since(get_indexed_version(index)):
        entries = _sum_net_changes(unindexed_changes, key)
        # With few buckets, writing one file per bucket from every task is cheaper than a second shuffle.
        entries = (
            mark_partitioned(entries) if index.table.buckets <= KEY_BUCKETS else entries
        )
        compact_fragmented_partitions(
            index.commit(
                "append", entries, progress={"indexed_version": snapshot.version}
            )
        )


def rows_per_day(snapshot: Snapshot, keys: DataFrame) -> DataFrame:
    """Return the row count (`weight`) in `snapshot` for each of `keys` and each `key_day` on which it has rows."""
    index = get_index_table(snapshot.table, keys.columns).latest()
    unindexed_changes = snapshot.since(get_indexed_version(index))
    entry_dfs = [index.matching(keys)] if index.exists else []
    if unindexed_changes or not entry_dfs:
        entry_dfs.append(
            semi_join(_sum_net_changes(unindexed_changes, keys.columns), keys)
        )
    entries = union_all(entry_dfs)
    return (
        entries.groupBy(*keys.columns, "key_day")
        .agg(F.sum("weight").alias("weight"))
        .where("weight > 0")
    )


def find_days_with_keys(snapshot: Snapshot, keys: DataFrame) -> set[date]:
    """Return the days on which `snapshot` has rows matching any of `keys`."""
    return collect_distinct_days(rows_per_day(snapshot, keys))


def collect_distinct_days(entries: DataFrame) -> set[date]:
    return {day for (day,) in entries.select("key_day").distinct().collect()}


def _sum_net_changes(changes: Changes, key: Sequence[str]) -> DataFrame:
    by_day = changes.signed_rows().groupBy(*key, partition_date().alias("key_day"))
    return by_day.agg(F.sum("weight").alias("weight")).where("weight != 0")
