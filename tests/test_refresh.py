"""Tests for incremental refreshes of the clean tables and the star schema."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.rows import make_pos_row, make_warehouse_row, make_shipment_row, order
from tests.support import (
    list_data_files,
    write_landing_csv,
    create_df,
    values,
    write_archive,
)
from tillhouse.functions.text import canonical
from tillhouse.model.bronze import to_raw
from tillhouse.model.silver import POS_CLEANING, WAREHOUSE_CLEANING, ColumnMapping
from tillhouse.operators.compaction import compact
from tillhouse.plans import backfill, legacy
from tillhouse.plans.gold import refresh_star
from tillhouse.plans.lake import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_INVENTORY,
    FACT_SALES,
    FACT_SHIPMENTS,
    STAR_TABLES,
    clean_table,
    raw_table,
)
from tillhouse.plans.maintenance import find_expired_folders
from tillhouse.plans.silver import (
    MissingRawRowsError,
    cleaning_report,
    refresh_clean_tables,
    replay_period,
)
from tillhouse.plans.staged_loads import gold_layer_run, table_history
from tillhouse.plans.star import ArchiveStar, StoredStar
from tillhouse.plans.steps import LoadError, require_success
from tillhouse.sources.archive import Archive
from tillhouse.sources.feeds import ONLINE, POS, SHIPMENTS, WAREHOUSE
from tillhouse.sources.table import Table


def append_raw(lake, feed, *rows):
    source_df = create_df(lake.spark, feed.layout(), [row.values() for row in rows])
    lake.table(raw_table(feed)).append(to_raw(source_df, feed))


def refresh(lake, *tables):
    require_success(refresh_clean_tables(lake))
    return require_success(refresh_star(lake, tables or STAR_TABLES))


def read_table_rows(lake, table, *columns):
    return values(lake.table(table).read(), *columns)


def on(day: int) -> str:
    return f"2024-03-{day:02d} 00:00:00"


@pytest.fixture
def break_table(monkeypatch):
    """Return a function that makes writes fail for tables with a given path suffix, until the patch is undone."""
    original_write = Table.write

    def inject_failure(path_suffix: str):
        def failing_write(table, *args):
            if table.path.endswith(path_suffix):
                raise OSError("the disk is full")
            return original_write(table, *args)

        monkeypatch.setattr(Table, "write", failing_write)
        return monkeypatch

    return inject_failure


def test_order_line_is_superseded_only_by_later_valid_row(lake):
    append_raw(
        lake, ONLINE, order(5), order(6, stock_code="P2"), order(7, invoice_date=on(2))
    )
    first_run = require_success(refresh_clean_tables(lake, [ONLINE]))
    updates = [
        order(4, unit_price="9"),
        order(8, unit_price="0"),
        order(9, stock_code=" p2", unit_price="3"),
    ]
    append_raw(lake, ONLINE, *updates, order(10, stock_code=None))
    second_run = require_success(refresh_clean_tables(lake, [ONLINE]))
    third_run = require_success(refresh_clean_tables(lake, [ONLINE]))

    assert read_table_rows(lake, clean_table(ONLINE), "row_no", "total_amount") == [
        (5, 3),
        (7, 3),
        (9, 6),
        (10, 3),
    ]
    reports = [
        tuple(cleaning_report(run).first())[1:]
        for run in (first_run, second_run, third_run)
    ]
    assert reports == [(False, 3, 0, 3), (False, 1, 1, 4), (True, 0, 0, 4)]
    assert second_run[0].snapshot.since(first_run[0].snapshot.version).days == {
        date(2024, 3, 1)
    }


def test_newly_approved_column_is_added_to_clean_table_without_breaking_refresh(lake):
    append_raw(lake, POS, make_pos_row(1))
    refresh(lake, DIM_DATE)
    append_raw(
        lake,
        POS.approving("coupon_code"),
        make_pos_row(2, bill_date="03-03-2024") | {"coupon_code": "SPRING"},
    )
    refresh(lake, DIM_DATE)
    assert read_table_rows(lake, clean_table(POS), "row_no", "coupon_code") == [
        (1, None),
        (2, "SPRING"),
    ]
    assert read_table_rows(lake, DIM_DATE, "date_key", "is_weekend") == [
        (20240301, False),
        (20240303, True),
    ]


def test_pass_through_column_is_populated_by_subsequent_loads(lake):
    append_raw(lake, ONLINE, order(1, city="Ashby", initial_stock_level=" 5"))
    require_success(refresh_clean_tables(lake, pass_through=True))
    append_raw(lake, ONLINE, order(2, city="Ashby", initial_stock_level="n/a"))
    require_success(refresh_clean_tables(lake))
    assert read_table_rows(
        lake, clean_table(ONLINE), "row_no", "city", "initial_stock_level"
    ) == [(2, "Unknown", "n/a")]


def test_reissued_warehouse_log_is_deduplicated_across_partitions(lake):
    append_raw(
        lake,
        WAREHOUSE,
        make_warehouse_row(1, event_date="2024/03/05"),
        make_warehouse_row(2, log_id=None),
    )
    refresh(lake, FACT_INVENTORY)
    append_raw(
        lake,
        WAREHOUSE,
        make_warehouse_row(3),
        make_warehouse_row(
            4, log_id=None, event_date="Mar 09, 2024", quantity_change="4"
        ),
    )
    refresh(lake, FACT_INVENTORY)
    assert read_table_rows(lake, FACT_INVENTORY, "log_id", "day", "qty_change") == [
        (None, 9, 4),
        ("L1", 5, 10),
    ]


def test_late_sale_splits_scd2_version_and_correction_restores_it(lake):
    def read_versions_and_sales():
        versions_df = lake.table(DIM_CUSTOMER).read().where("customer_id = '7'")
        sales_df = (
            lake.table(FACT_SALES)
            .read()
            .select("day", "customer_id", F.day("customer_valid_from"))
        )
        return values(
            versions_df.select(F.day("valid_from"), F.day("valid_to"), "country")
        ), values(sales_df)

    append_raw(
        lake,
        ONLINE,
        order(1, invoice_date=on(1)),
        order(2, invoice_no="109", invoice_date=on(9)),
    )
    refresh(lake, FACT_SALES)
    unchanged_folders = lake.table(FACT_SALES).latest().folders_of([date(2024, 3, 1)])

    late_order = order(3, invoice_no="105", invoice_date=on(5), country="Sudland")
    append_raw(lake, ONLINE, late_order)
    refresh(lake, FACT_SALES)
    split_versions = [(1, 5, "Norland"), (5, 9, "Sudland"), (9, None, "Norland")]
    assert read_versions_and_sales() == (
        split_versions,
        [(1, "7", 1), (5, "7", 5), (9, "7", 9)],
    )

    append_raw(lake, ONLINE, late_order | {"row_no": 4, "customer_id": "8"})
    refresh(lake, FACT_SALES)
    assert read_versions_and_sales() == (
        [(1, None, "Norland")],
        [(1, "7", 1), (5, "8", 5), (9, "7", 1)],
    )
    assert unchanged_folders <= lake.table(FACT_SALES).latest().folders


def test_failed_refresh_is_not_visible_to_readers_and_completes_on_retry(
    lake, break_table
):
    append_raw(lake, ONLINE, order(1), order(2, invoice_no="101", invoice_date=on(2)))
    refresh(lake)
    before = lake.table(FACT_SALES).latest()
    append_raw(lake, SHIPMENTS, make_shipment_row(1))
    require_success(refresh_clean_tables(lake))

    failure_patch = break_table("fact_shipments")
    statuses = {outcome.table: outcome.status for outcome in refresh_star(lake)}
    assert (statuses[DIM_PRODUCT], statuses[FACT_SALES], statuses[FACT_SHIPMENTS]) == (
        "skipped",
        "done",
        "failed",
    )
    assert values(StoredStar(lake).lines(), "city") == [("Unknown",), ("Unknown",)]
    assert find_expired_folders(lake, FACT_SALES, kept_versions=1) == []

    failure_patch.undo()
    assert [outcome.table for outcome in refresh(lake) if not outcome.skipped] == [
        FACT_SHIPMENTS
    ]
    assert values(StoredStar(lake).lines(), "city") == [("Corley",), ("Unknown",)]
    assert read_table_rows(
        lake, FACT_SHIPMENTS, "customer_id", "has_sale", "delivery_days"
    ) == [("7", True, 2)]
    replaced_paths = [
        f"{before.table.path}/{folder.path}"
        for folder in before.folders_of([date(2024, 3, 1)])
    ]
    assert find_expired_folders(lake, FACT_SALES, kept_versions=1) == replaced_paths

    files = set(Path(lake.root).rglob("*"))
    assert all(outcome.skipped for outcome in refresh(lake))
    assert set(Path(lake.root).rglob("*")) == files


def test_replay_overwrites_period_and_propagates_to_star_schema(lake):
    append_raw(
        lake, POS, make_pos_row(1, bill_date=on(1)), make_pos_row(2, bill_date=on(2))
    )
    refresh(lake, DIM_CUSTOMER)
    before = lake.table(clean_table(POS)).latest()
    corrected_rules = POS_CLEANING.corrected(
        city=ColumnMapping("store_city", canonical)
    )
    for _ in range(2):
        after = replay_period(
            lake, corrected_rules, date(2024, 3, 2), date(2024, 3, 31)
        )
    assert after.since(before.version).days == {date(2024, 3, 2)}
    refresh(lake, DIM_CUSTOMER)
    assert read_table_rows(lake, DIM_CUSTOMER, "city", "is_current") == [
        ("ASHBY", True),
        ("Ashby", False),
        ("Unknown", True),
    ]
    with pytest.raises(ValueError, match="can move between days"):
        replay_period(lake, WAREHOUSE_CLEANING, date(2024, 3, 2), date(2024, 3, 31))


def test_replay_is_rejected_if_it_would_drop_backfilled_rows(spark, lake, tmp_path):
    archive = write_archive(
        tmp_path / "archive",
        {POS.archive_table: [make_pos_row(n, bill_no=f"B{n}") for n in range(5)]},
    )
    backfill.load_clean_tables(lake, Archive(spark, archive), [POS])
    append_raw(lake, POS, make_pos_row(5, bill_no="late"))
    require_success(refresh_clean_tables(lake))
    with pytest.raises(MissingRawRowsError, match="a replay would lose it"):
        replay_period(lake, POS_CLEANING, date(2024, 1, 1), date(2024, 12, 31))
    assert len(read_table_rows(lake, clean_table(POS))) == 6


def test_second_backfill_loads_new_rows_and_duplicates_regardless_of_landing_time(
    spark, lake, tmp_path
):
    rows = [
        order(n, invoice_no=str(n), landed_at=datetime(2024, 3, day))
        for n, day in enumerate([5, 5, 4, 6], 1)
    ]
    for batch in (rows[:1], [*rows, rows[0], rows[1]]):
        archive = write_archive(
            tmp_path / f"archive-{len(batch)}", {ONLINE.archive_table: batch}
        )
        cleaned_df = backfill.silver_online(spark, archive, lake.root)
    assert values(cleaned_df, "row_no") == [(1,), (2,), (3,), (4,)]
    assert read_table_rows(lake, raw_table(ONLINE), "row_no") == [
        (1,),
        (1,),
        (2,),
        (2,),
        (3,),
        (4,),
    ]


def test_shipment_fact_reflects_late_sale_customer_correction_and_shipment_update(lake):
    def load_and_read_shipments(feed, row) -> list[tuple]:
        append_raw(lake, feed, row)
        refresh(lake, FACT_SHIPMENTS)
        return read_table_rows(
            lake,
            FACT_SHIPMENTS,
            "day",
            "has_sale",
            "customer_id",
            "customer_valid_from",
        )

    assert load_and_read_shipments(SHIPMENTS, make_shipment_row(1)) == [
        (2, False, "Unknown", datetime(1900, 1, 1))
    ]
    assert load_and_read_shipments(ONLINE, order(1)) == [
        (2, True, "7", datetime(2024, 3, 1, 10))
    ]
    assert load_and_read_shipments(ONLINE, order(2, customer_id="8")) == [
        (2, True, "8", datetime(2024, 3, 1, 10))
    ]
    assert load_and_read_shipments(
        SHIPMENTS, make_shipment_row(2, ship_timestamp=on(5))
    ) == [(5, True, "8", datetime(2024, 3, 1, 10))]


def test_staged_refresh_compacts_after_merge(spark, lake, tmp_path):
    rows = [order(1), order(2, invoice_no="late", landed_at=datetime(2024, 8, 1))]
    gold_layer_run(
        spark,
        write_archive(tmp_path / "archive", {ONLINE.archive_table: rows}),
        lake_dir=lake.root,
    )
    snapshot = lake.table(FACT_SALES).latest()
    assert (
        snapshot.operation,
        len(snapshot.read().inputFiles()),
        snapshot.read().count(),
    ) == ("compact", 1, 2)


def test_backfill_rejects_archive_missing_event_time_column(
    spark, lake, messy_dir, tmp_path
):
    Archive(spark, messy_dir).feed(POS).drop("bill_date").write.parquet(
        f"{tmp_path}/pos_bills.parquet"
    )
    with pytest.raises(LoadError, match="pos_bills.parquet lacks bill_date"):
        backfill.load_clean_tables(lake, Archive(spark, tmp_path), [POS])


def test_repeated_backfill_writes_no_new_files(spark, lake, messy_dir):
    for job in (backfill.silver_pos, backfill.gold_dim_date):
        first_result = values(job(spark, messy_dir, lake.root))
        files = list_data_files(lake.root)
        assert values(job(spark, messy_dir, lake.root)) == first_result
        assert list_data_files(lake.root) == files


def test_extending_legacy_dimension_is_idempotent(spark, lake, messy_dir):
    archive = Archive(spark, messy_dir)
    table = lake.table(DIM_CUSTOMER)
    before = table.overwrite(legacy.read_legacy_customers(archive))
    after = legacy.extend_dimension(table, ArchiveStar(archive).sales())
    assert (after.version, after.schema) == (before.version + 1, before.schema)
    assert legacy.extend_dimension(table, ArchiveStar(archive).sales()) == after
    customers_df = (
        after.read()
        .groupBy("customer_id")
        .agg(F.max("valid_from").alias("start"), F.count_if("is_current"))
    )
    assert {
        current_count
        for _, start, current_count in customers_df.collect()
        if start > datetime(2024, 1, 1)
    } == {1}


def test_table_history_lists_appends_and_compaction(spark, tmp_path):
    landing_times = [datetime(2024, 3, day) for day in range(11, 16)]
    rows = [
        order(n, landed_at=landed_at, invoice_date=on(1 + n % 2))
        for n, landed_at in enumerate(landing_times)
    ]
    archive = write_archive(tmp_path / "archive", {ONLINE.archive_table: rows})
    history_df = table_history(
        spark, archive, cutoffs=[landed_at.date() for landed_at in landing_times[1:]]
    )
    expected_appends = [(version, "append", 1, 1, 0, 6, 2) for version in (2, 3, 4, 5)]
    assert values(history_df) == [*expected_appends, (6, "compact", 2, 5, 5, 6, 2)]
