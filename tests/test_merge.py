"""Tests for upserts, conditional merges and incrementally maintained aggregates."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import create_df, values
from tillhouse.operators import merge
from tillhouse.operators.aggregates import refresh_aggregate
from tillhouse.sources.table import Table

COMPARED_COLUMNS = ("id", "value", "day")


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from (id, value, day) tuples dated March 2024."""
    schema = "id string, value int, year int, month int, day int"
    return lambda *records: create_df(
        spark, schema, [(key, value, 2024, 3, day) for key, value, day in records]
    )


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    table = Table(spark, tmp_path / "table", daily=True)
    table.append(rows(("a", 1, 1), ("b", 2, 1), (None, 3, 2), ("c", 4, 3)))
    return table


def test_upsert_replaces_entire_rows_and_preserves_other_partitions(table, rows):
    before = table.latest()
    source_df = rows(("a", None, 1), (None, 30, 2), ("a", 50, 4)).withColumn(
        "note", F.lit("new")
    )
    after = merge.upsert_by_partition(table, source_df, ["id"])
    expected = [
        (None, 30, 2, "new"),
        ("a", None, 1, "new"),
        ("a", 50, 4, "new"),
        ("b", 2, 1, None),
        ("c", 4, 3, None),
    ]
    assert values(after.read(), *COMPARED_COLUMNS, "note") == expected
    assert after.metrics == {"inserted": 1, "updated": 2, "deleted": 0}
    assert after.folders & before.folders == before.folders_of([date(2024, 3, 3)])

    audited_df = merge.with_merge_action(
        after.read(), before.read(), source_df, ["id", "day"]
    )
    assert [row[-1] for row in values(audited_df)] == [
        "updated",
        "updated",
        "inserted",
        "kept",
        "kept",
    ]
    assert (
        values(
            merge.upsert_by_partition(table, source_df, ["id"]).read(),
            *COMPARED_COLUMNS,
            "note"
        )
        == expected
    )


def test_upsert_moves_key_to_new_partition_only_with_higher_precedence(table, rows):
    after = merge.upsert(
        table,
        rows(("a", 9, 5), ("b", 1, 5)),
        ["id"],
        update_if=merge.has_higher_precedence(["value"]),
    )
    assert values(after.read(), *COMPARED_COLUMNS) == [
        (None, 3, 2),
        ("a", 9, 5),
        ("b", 2, 1),
        ("c", 4, 3),
    ]


def test_inserts_do_not_rewrite_existing_files(table, rows):
    before = table.latest()
    assert before.folders < merge.upsert(table, rows(("d", 5, 1)), ["id"]).folders


def test_upsert_with_empty_source_is_noop(table, rows):
    before = table.latest()
    assert merge.upsert_by_partition(table, rows(), ["id"]) == before


def test_upsert_rejects_duplicate_source_keys(table, rows):
    before = table.latest()
    with pytest.raises(merge.DuplicateKeyError, match="'id': None"):
        merge.upsert_by_partition(table, rows((None, 1, 1), (None, 2, 1)), ["id"])
    assert table.latest() == before


def test_failed_merge_leaves_rows_and_progress_unchanged(table, rows):
    before = table.latest()
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        merge.upsert(
            table,
            rows(("a", 0, 1)).withColumn("inverse", 1 / F.col("value")),
            ["id"],
            progress={"read": 1},
        )
    assert table.latest() == before


def test_reconcile_changes_only_differing_rows_within_scope(spark, table, rows):
    scope_df = create_df(spark, "day int", [(1,), (2,)])
    desired_df = rows(("a", 7, 1), (None, 3, 2), ("e", 8, 2))
    after = merge.reconcile(table, desired_df, ["id"], within=scope_df)
    assert values(after.read(), *COMPARED_COLUMNS) == [
        (None, 3, 2),
        ("a", 7, 1),
        ("c", 4, 3),
        ("e", 8, 2),
    ]
    assert after.metrics == {"inserted": 1, "updated": 1, "deleted": 1}
    assert merge.reconcile(table, desired_df, ["id"], within=scope_df) == after


def test_conditional_merge_applies_actions_and_drops_staging_column(table, rows):
    updates_df = rows(("a", 10, 9), ("x", 11, 9)).withColumn(
        "merge_action", F.lit("UPDATE")
    )
    inserts_df = rows(("b", 12, 9), ("y", 13, 9)).withColumn(
        "merge_action", F.lit("INSERT")
    )
    after = merge.apply_actions(
        table, updates_df.union(inserts_df), ["id"], updates=["value"]
    )
    assert values(after.read(), *COMPARED_COLUMNS) == [
        (None, 3, 2),
        ("a", 10, 1),
        ("b", 2, 1),
        ("c", 4, 3),
        ("y", 13, 9),
    ]
    assert "merge_action" not in after.read().columns
    assert (
        merge.apply_actions(
            table, updates_df.union(inserts_df), ["id"], updates=["value"]
        )
        == after
    )


def test_aggregate_reads_full_input_only_when_extremum_is_retracted(spark, tmp_path):
    def make_df(*rows):
        return create_df(spark, "id string, peak int", rows)

    def aggregate_max(rows):
        return rows.groupBy("id").agg(F.max("peak").alias("peak"))

    table = Table(spark, tmp_path / "peaks")
    refresh = partial(refresh_aggregate, table, ["id"], combine=aggregate_max)
    table.append(make_df(("a", 5), ("b", 5), ("c", 5)))
    incremental = refresh(
        increments=make_df(("a", 6), ("b", 1)),
        withdrawn=make_df(("c", 2)),
        whole_input=pytest.fail,
    )
    assert values(incremental.read()) == [("a", 6), ("b", 5), ("c", 5)]
    recomputed = refresh(
        increments=make_df(),
        withdrawn=make_df(("b", 5), ("c", 5)),
        whole_input=lambda: make_df(("b", 1)),
    )
    assert values(recomputed.read()) == [("a", 6), ("b", 1)]
