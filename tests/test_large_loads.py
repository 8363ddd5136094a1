"""Tests that large loads minimize shuffles of wide rows and produce the same tables as small loads."""

import gzip
import os
import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.rows import make_shipment_row, order
from tests.support import list_data_files, write_landing_csv, create_df, values
from tests.test_refresh import append_raw, on, refresh, read_table_rows
from tillhouse.model.bronze import to_raw
from tillhouse.model.silver import ONLINE_CLEANING
from tillhouse.operators import day_plan, merge, relational
from tillhouse.plans import gold
from tillhouse.plans.bronze import repartition_raw_rows, ingest
from tillhouse.plans.lake import (
    DIM_CUSTOMER,
    FACT_SALES,
    FACT_SHIPMENTS,
    KPI_SUMMARY,
    clean_table,
    raw_table,
)
from tillhouse.plans.silver import refresh_clean_table
from tillhouse.plans.steps import require_success
from tillhouse.quality import reconciliation
from tillhouse.sources import table
from tillhouse.sources.feeds import ONLINE, SHIPMENTS
from tillhouse.sources.landing import Landing


@pytest.fixture
def shuffles_of(capsys, configured):
    """Disable auto-broadcast joins and return a function listing the input columns of each shuffle in a plan."""
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_shuffle_columns(df) -> list[set[str]]:
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+]: (.*)", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    return get_shuffle_columns


@pytest.fixture
def writes(monkeypatch) -> list[tuple]:
    """Record the path and DataFrame of every Parquet write to a table or scratch directory."""
    original_parquet = DataFrameWriter.parquet
    recorded_writes = []

    def parquet_spy(writer, path):
        recorded_writes.append((path, writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return recorded_writes


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the row thresholds so that the test data is treated as a large load."""
    monkeypatch.setattr(day_plan, "ROWS_PER_TASK", 8)
    monkeypatch.setattr(merge, "WHOLE_DAY_ROWS", 1)
    monkeypatch.setattr(table, "SWEEPING_ROWS", 1)


def test_new_partition_rows_are_shuffled_once_per_table(lake, writes, shuffles_of):
    for day in (1, 2):
        append_raw(lake, ONLINE, order(day, invoice_no=str(day), invoice_date=on(day)))
        append_raw(lake, SHIPMENTS, make_shipment_row(day, invoice_id=str(day)))
        writes.clear()
        refresh(lake, FACT_SALES)
        for name in (clean_table(ONLINE), FACT_SALES):
            (written_df,) = (
                df
                for path, df in writes
                if path.startswith(f"{lake.table(name).path}/write_id")
            )
            (wide_shuffle,) = (
                columns
                for columns in shuffles_of(written_df)
                if "unit_price" in columns
            )
            assert (
                day_plan.TASK_COLUMN in wide_shuffle and "sales_key" not in wide_shuffle
            )
            assert day_plan.TASK_COLUMN not in lake.table(name).read().columns
    assert lake.table(FACT_SALES).latest().metrics == {
        "inserted": 1,
        "updated": 0,
        "deleted": 0,
    }
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(lake.root)
    } == {"ZSTD"}


def test_plan_days_splits_large_partition_unless_key_is_skewed(spark, monkeypatch):
    monkeypatch.setattr(day_plan, "ROWS_PER_TASK", 1000)
    df = spark.range(10_000).withColumn("time", F.lit(on(1)).cast("timestamp_ntz"))
    repartitioned_df = day_plan.plan_days(df, "time", ["id"]).deal(df)
    partition_sizes = [
        size
        for _, size in repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 1200
    assert (
        day_plan.plan_days(
            df.withColumn("id", F.greatest("id", F.lit(3000))), "time", ["id"]
        )
        is None
    )


def test_on_time_raw_rows_skip_shuffle_only_when_clustered_by_day(spark, lake):
    days = [*range(1, 11)] * 10
    orders = [
        order(n, invoice_date=on(day), landed_at=datetime(2024, 3, day))
        for n, day in enumerate(days)
    ]
    orders.append(order(100, landed_at=datetime(2024, 9, 1)))
    raw_df = to_raw(
        create_df(spark, ONLINE.layout(), [row.values() for row in orders]), ONLINE
    )
    for df, skips_shuffle in (
        (raw_df.repartition(5, "day"), True),
        (raw_df.repartition(5, "row_no"), False),
    ):
        result_df = repartition_raw_rows(lake.table(raw_table(ONLINE)), df)
        assert (
            day_plan.TASK_COLUMN in result_df.columns,
            values(result_df, *raw_df.columns),
        ) == (skips_shuffle, values(raw_df))


def test_overwrites_changed_partitions_and_keeps_unchanged_ones(
    lake, as_if_large, writes, shuffles_of
):
    append_raw(
        lake,
        ONLINE,
        *(order(day, invoice_no=str(day), invoice_date=on(day)) for day in (1, 2, 3)),
    )
    refresh(lake, FACT_SALES)
    append_raw(
        lake,
        SHIPMENTS,
        make_shipment_row(1, invoice_id="1"),
        make_shipment_row(2, invoice_id="2", city=None),
    )
    writes.clear()
    refresh(lake, FACT_SALES)
    snapshot = lake.table(FACT_SALES).latest()
    assert values(snapshot.read(), "day", "city") == [
        (1, "Corley"),
        (2, "Unknown"),
        (3, "Unknown"),
    ]
    assert (snapshot.since(1).days, snapshot.metrics) == (
        {date(2024, 3, 1)},
        {"inserted": 0, "updated": 1, "deleted": 0},
    )
    (written_df,) = (
        df for path, df in writes if path.startswith(f"{snapshot.table.path}/write_id")
    )
    assert [
        "sales_key" in columns
        for columns in shuffles_of(written_df)
        if "unit_price" in columns
    ] == [False]


def test_shipment_moved_to_new_partition_is_written_once_and_removed_from_old(
    lake, writes
):
    append_raw(lake, SHIPMENTS, make_shipment_row(1))
    refresh(lake, FACT_SHIPMENTS)
    append_raw(lake, SHIPMENTS, make_shipment_row(2, ship_timestamp=on(5)))
    refresh(lake, FACT_SHIPMENTS)
    assert read_table_rows(lake, FACT_SHIPMENTS, "day") == [(5,)]
    (folder,) = lake.table(FACT_SHIPMENTS).latest().folders
    (written_df,) = (df for path, df in writes if path.endswith(folder.write_id))
    assert [Path(file).parent.name for file in written_df.inputFiles()] == ["day=5"]


def test_large_load_skips_index_lookup_for_customer_history_and_summary(
    lake, as_if_large, monkeypatch
):
    append_raw(
        lake,
        ONLINE,
        order(1, invoice_date=on(1)),
        order(2, invoice_no="109", invoice_date=on(9)),
    )
    refresh(lake, KPI_SUMMARY)
    append_raw(
        lake, ONLINE, order(3, invoice_no="105", invoice_date=on(5), country="Sudland")
    )
    for name, uses_index in (
        (DIM_CUSTOMER, False),
        (FACT_SALES, True),
        (KPI_SUMMARY, False),
    ):
        with monkeypatch.context() as patch:
            if not uses_index:
                patch.delattr(gold, "rows_per_day")
            refresh(lake, name)
    assert read_table_rows(lake, DIM_CUSTOMER, "country") == [
        ("Norland",),
        ("Norland",),
        ("Sudland",),
        ("Unknown",),
    ]
    assert read_table_rows(lake, KPI_SUMMARY) == [(9, 3, 3)]


def test_row_numbers_follow_file_order_for_on_time_and_late_rows(spark, lake, tmp_path):
    landing = Landing(spark, tmp_path / "landing", stamped=False)
    base_mtime = datetime(2024, 3, 9, 12).timestamp()
    for file_no in range(4):
        rows = [
            order(
                0,
                invoice_no=f"{file_no}{line_no}",
                invoice_date=on(9 if line_no % 2 else 1),
            )
            for line_no in range(4)
        ]
        path = write_landing_csv(
            landing,
            ONLINE,
            [{name: row[name] for name in ONLINE.columns} for row in rows],
        )
        os.utime(path, (base_mtime + file_no,) * 2)
    require_success(ingest(lake, landing, [ONLINE]))
    row_numbers, invoices = zip(
        *read_table_rows(lake, raw_table(ONLINE), "row_no", "invoice_no"), strict=True
    )
    assert (len(set(row_numbers)), list(invoices)) == (
        16,
        [f"{file_no}{line_no}" for file_no in range(4) for line_no in range(4)],
    )


def test_gzipped_landing_file_yields_same_rows_as_uncompressed(lake, landing):
    csv_path = write_landing_csv(
        landing, ONLINE, [order(1, description="two\nlines"), order(2)], line_end="\r\n"
    )
    csv_path.with_name("packed.csv.gz").write_bytes(
        gzip.compress(csv_path.read_bytes())
    )
    require_success(ingest(lake, landing, [ONLINE]))
    first, first_duplicate, second, second_duplicate = read_table_rows(
        lake, raw_table(ONLINE)
    )
    assert (first, second) == (first_duplicate, second_duplicate)


@pytest.mark.parametrize("words", [1, 1024])
def test_prefiltered_semi_join_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(relational, "_SIEVE_WORDS", words)
    df = spark.range(2000).select(
        F.nullif(F.col("id") % 1000, F.lit(0)).alias("key"), "id"
    )
    keys_df = df.where("id % 10 = 0").select("key")
    for dtype in ("bigint", "int"):
        assert values(
            relational.prefiltered_semi_join(
                df, keys_df.select(F.col("key").cast(dtype))
            )
        ) == values(df.where("id % 10 = 0"))


def test_upsert_copies_unchanged_rows_separately_and_bounds_file_count(spark, tmp_path):
    partition_columns = {"year": F.lit(2024), "month": F.lit(3), "day": F.lit(1)}
    target = table.Table(spark, tmp_path, daily=True)
    target.append(
        spark.range(6).withColumns(partition_columns | {"is_corrected": F.lit(False)})
    )
    files_per_version = []
    for row_id in range(4):
        correction_df = spark.range(row_id, row_id + 1).withColumns(
            partition_columns | {"is_corrected": F.lit(True)}
        )
        files_per_version.append(
            merge.upsert(target, correction_df, ["id"]).read().inputFiles()
        )
    assert sorted(
        spark.read.parquet(file).count() for file in files_per_version[0]
    ) == [1, 5]
    assert max(map(len, files_per_version)) <= 3
    assert values(target.read(), "id", "is_corrected") == [
        (row_id, row_id < 4) for row_id in range(6)
    ]


def test_landing_files_per_read_task_are_bounded(landing, configured):
    configured({"spark.sql.files.openCostInBytes": "4m"})
    for row_no in range(40):
        write_landing_csv(landing, ONLINE, [order(row_no)])
    assert (
        landing.spark.read.csv(
            landing.folder(ONLINE), schema=ONLINE.layout()
        ).rdd.getNumPartitions()
        >= 5
    )


def test_raw_amounts_are_aggregated_in_one_shuffle(lake, shuffles_of):
    append_raw(lake, ONLINE, order(1), order(1), order(2, unit_price="2"))
    amounts_df = reconciliation._aggregate_raw_amounts(
        lake.table(raw_table(ONLINE)).read(), ONLINE_CLEANING
    )
    assert len(shuffles_of(amounts_df)) == 1
    assert values(amounts_df, "raw_amount", "copy_amount", "superseded_amount") == [
        (10, 3, 3)
    ]


def test_index_entries_are_not_repartitioned_by_bucket(lake, writes, shuffles_of):
    append_raw(lake, ONLINE, order(1))
    refresh_clean_table(lake, ONLINE_CLEANING)
    assert [len(shuffles_of(df)) for path, df in writes if "/index_by_" in path] == [
        1,
        1,
    ]
