"""Tests for table storage: atomic commits, versioning, schema evolution and scratch directories."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import list_data_files, create_df, values
from tillhouse.operators import compaction
from tillhouse.operators.compaction import compact, compact_fragmented_partitions
from tillhouse.operators.key_index import rows_per_day, update_index
from tillhouse.plans.maintenance import get_commit_history, diff_versions
from tillhouse.sources.files import Journal
from tillhouse.sources.scratch import (
    keeping_only_result,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from tillhouse.sources.table import COMPACTION_WRITE_THRESHOLD, SchemaChangeError, Table

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "table", daily=True)


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from (id, day) pairs in March 2024."""
    return lambda *pairs: create_df(
        spark,
        "id int, year int, month int, day int",
        [(row_id, 2024, 3, day) for row_id, day in pairs],
    )


def test_time_travel_reads_earlier_versions(table, rows):
    table.append(rows((1, 1), (2, 2)))
    table.append(rows((3, 2)))
    table.overwrite(rows((4, 2)), days=[SECOND])
    assert [values(table.at(version).read(), "id") for version in (1, 2, 3)] == [
        [(1,), (2,)],
        [(1,), (2,), (3,)],
        [(1,), (4,)],
    ]
    changes_df = diff_versions(table.at(1), table.at(3), ["id"], ["day"])
    assert values(changes_df) == [(2, "deleted", 2, None), (4, "inserted", None, 2)]


def test_failed_write_leaves_table_unchanged(table, rows):
    before = table.append(rows((1, 1)))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.overwrite(rows((2, 1), (0, 2)).withColumn("inverse", 1 / F.col("id")))
    assert table.latest() == before
    assert values(table.read(), "id") == [(1,)]


def test_uncommitted_files_are_not_visible(table, rows):
    table.append(rows((1, 1)))
    table.write("append", rows((2, 1)))
    assert values(table.read(), "id") == [(1,)]


def test_commit_from_stale_snapshot_is_rejected(table, rows):
    stale_snapshot = table.append(rows((1, 1)))
    table.append(rows((2, 1)))
    with pytest.raises(FileExistsError):
        stale_snapshot.commit("append", rows((3, 1)))
    assert values(table.read(), "id") == [(1,), (2,)]


def test_added_column_is_null_for_existing_rows_without_rewriting_files(table, rows):
    table.append(rows((1, 1)))
    old_files = set(table.read().inputFiles())
    table.append(rows((2, 1)).withColumn("coupon", F.lit("A")))
    assert values(table.read(), "id", "coupon") == [(1, None), (2, "A")]
    assert old_files < set(table.read().inputFiles())


def test_column_type_change_is_rejected(table, rows):
    table.append(rows((1, 1)))
    files = list_data_files(table.path)
    with pytest.raises(SchemaChangeError, match="id is stored as int"):
        table.append(rows((2, 1)).withColumn("id", F.lit("two")))
    assert list_data_files(table.path) == files


def test_null_partition_value_is_rejected(table, rows):
    with pytest.raises(ValueError, match="needs a year, month and day"):
        table.append(rows((1, None)))
    assert not table.latest().exists


def test_date_range_read_prunes_partitions(table, rows):
    table.append(rows((1, 1), (2, 2), (3, 3)))
    pruned_df = table.read([SECOND])
    assert values(pruned_df) == [(2, 2024, 3, 2)]
    assert [Path(file).parent.name for file in pruned_df.inputFiles()] == ["day=2"]


def test_delta_excludes_rewritten_but_unchanged_rows(table, rows):
    table.append(rows((1, 1), (2, 1), (3, 2)))
    changes = table.overwrite(rows((1, 1), (4, 1)), days=[FIRST]).since(1)
    assert changes.days == {FIRST}
    assert values(changes.delta("id")) == [(2, -1), (4, 1)]


def test_compaction_leaves_one_file_per_small_partition_and_preserves_rows(table, rows):
    for i in range(3):
        fragmented = table.append(rows((i, 1), (9, 1), (i, 2 + i)))
    compacted = compact(fragmented)
    assert values(compacted.read()) == values(fragmented.read())
    assert len(compacted.read([FIRST]).inputFiles()) == 1
    assert compacted.folders_of([SECOND]) == fragmented.folders_of([SECOND])
    assert not compacted.since(fragmented.version)
    assert compact(compacted) == compacted


def test_compaction_splits_large_partition_into_multiple_files(spark, table):
    columns = {
        "year": F.lit(2024),
        "month": F.lit(3),
        "day": F.lit(1),
        "noise": F.sha2(F.col("id").cast("string"), 256),
    }
    fragmented = table.append(
        spark.range(0, 24_000, numPartitions=24).withColumns(columns), layout_only=True
    )
    compacted = compact(fragmented, target_bytes=400_000)
    assert 1 < len(compacted.read().inputFiles()) <= 6
    assert values(compacted.read(), "id") == [(i,) for i in range(24_000)]
    assert compact(compacted, target_bytes=400_000) == compacted


def test_interrupted_compaction_leaves_table_unchanged(table, rows, monkeypatch):
    table.append(rows((1, 1)))
    before = table.append(rows((2, 1)))
    monkeypatch.delattr(Journal, "write")
    with pytest.raises(AttributeError):
        compact(before)
    assert table.latest() == before
    assert values(table.read(), "id") == [(1,), (2,)]


@pytest.mark.parametrize("daily", [True, False])
def test_auto_compaction_runs_only_at_write_threshold(spark, tmp_path, rows, daily):
    table = Table(spark, tmp_path / "table", daily=daily)
    folder_counts = [
        len(compact_fragmented_partitions(table.append(rows((n, 1)))).folders)
        for n in range(COMPACTION_WRITE_THRESHOLD)
    ]
    assert folder_counts == [*range(1, COMPACTION_WRITE_THRESHOLD), 1]
    assert table.read().count() == COMPACTION_WRITE_THRESHOLD


def test_auto_compaction_considers_only_partitions_from_latest_write(
    table, rows, monkeypatch
):
    for i in range(COMPACTION_WRITE_THRESHOLD):
        table.append(rows((i, 1), (i, 2)))
    compact_calls = []
    monkeypatch.setattr(
        compaction, "compact", lambda _snapshot, days: compact_calls.append(days)
    )
    for day in (2, 3):
        compact_fragmented_partitions(table.append(rows((9, day))))
    assert compact_calls == [{SECOND}]


def test_bucketed_table_prunes_buckets_and_preserves_bucket_count(spark, tmp_path):
    Table(spark, tmp_path, bucketed_by=["id"], buckets=5).append(spark.range(100))
    reopened = Table(spark, tmp_path, bucketed_by=["id"], buckets=7)
    compacted = compact(reopened.append(spark.range(100)))
    matched_df = compacted.matching(spark.range(42, 43))
    assert (
        values(matched_df),
        len(matched_df.inputFiles()),
        len(compacted.folders),
    ) == ([(42,), (42,)], 1, 5)


def test_rows_per_day_is_correct_when_index_is_missing_stale_or_ahead(
    spark, table, rows
):
    snapshot_v1 = table.append(rows((1, 1), (1, 2), (1, 2), (None, 1), (2, 3)))
    snapshot_v2 = table.overwrite(rows((None, 2)), days=[SECOND])
    keys_df = create_df(spark, "id int", [(1,), (None,)])
    for indexed_snapshot in (table.at(0), snapshot_v1, snapshot_v2):
        update_index(indexed_snapshot, ["id"])
        assert values(rows_per_day(snapshot_v1, keys_df)) == [
            (None, FIRST, 1),
            (1, FIRST, 1),
            (1, SECOND, 2),
        ]
        assert values(rows_per_day(snapshot_v2, keys_df)) == [
            (None, FIRST, 1),
            (None, SECOND, 1),
            (1, FIRST, 1),
        ]


def test_history_lists_latest_commits(table, rows):
    table.append(rows((1, 1)))
    table.append(rows((2, 1), (3, 2)))
    history_df = get_commit_history(compact(table.latest()), commits=2).drop(
        "committed_at"
    )
    assert values(history_df) == [
        (2, "append", 2, 2, 0, 3, 2),
        (3, "compact", 1, 2, 2, 3, 2),
    ]


def test_history_row_counts_are_null_for_files_deleted_by_retention(table, rows):
    (expired,) = table.append(rows((1, 1), (2, 1))).folders
    current = table.overwrite(rows((3, 1)))
    shutil.rmtree(f"{table.path}/{expired.path}")
    assert values(
        get_commit_history(current), "version", "rows_written", "rows_replaced"
    ) == [(1, None, 0), (2, 1, None)]


def test_maintenance_handles_table_with_no_commits(table):
    assert values(get_commit_history(compact(table.latest()))) == [
        (0, None, None, 0, 0, 0, 0, 0)
    ]


def test_journal_returns_latest_entry_number(spark, tmp_path):
    journal = Journal(spark, tmp_path / "notes")
    for entry_number in range(19):
        assert journal.last_number() == entry_number
        journal.write(entry_number + 1, {})


def test_scratch_dirs_are_created_in_checkpoint_dir_and_removed_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_checkpoint_dir(spark) == checkpoint_dir
    unscoped_df = materialize(spark.range(2))
    before = set(Path(checkpoint_dir).iterdir())
    with scratch_scope():
        assert materialize(spark.range(3)).count() == 3
        assert set(Path(checkpoint_dir).iterdir()) > before
    assert set(Path(checkpoint_dir).iterdir()) == before
    assert unscoped_df.count() == 2


def test_keeping_only_result_removes_intermediate_data(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        result_df = keeping_only_result(
            lambda: materialize(materialize(spark.range(5)).where("id > 1"))
        )()
        assert (result_df.count(), len(set(checkpoint_dir.iterdir()) - before)) == (
            3,
            1,
        )
    assert set(checkpoint_dir.iterdir()) == before
