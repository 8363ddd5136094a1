"""Tests that high-volume loads minimize shuffles, pack shuffled rows and produce the same tables as small loads."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import test_large_loads
from tests.rows import make_shipment_row, order
from tests.support import create_df, values, write_archive
from tests.test_refresh import append_raw, on, refresh, read_table_rows
from tillhouse.model import dimensions, facts
from tillhouse.model.bronze import to_raw
from tillhouse.model.silver import SHIPMENTS_CLEANING
from tillhouse.operators import day_plan, merge, packing, relational
from tillhouse.operators.compaction import compact
from tillhouse.plans.bronze import repartition_raw_rows
from tillhouse.plans.lake import DIM_CUSTOMER, FACT_SALES, FACT_SHIPMENTS, clean_table
from tillhouse.plans.silver import refresh_clean_table, refresh_clean_tables
from tillhouse.quality.lineage import lineage_counts
from tillhouse.sources.feeds import ONLINE, SHIPMENTS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.streaming import marts

as_if_large = test_large_loads.as_if_large
shuffles_of = test_large_loads.shuffles_of
writes = test_large_loads.writes


@pytest.fixture
def as_if_many(monkeypatch):
    monkeypatch.setattr(day_plan, "MANY_ROWS", 1)


def get_rows_written(target: Table, writes: list[tuple]):
    (written_df,) = (
        df for path, df in writes if path.startswith(target.path + "/write_id")
    )
    return written_df


def get_packed_shuffle_flags(shuffles: list[set[str]], column: str) -> list[bool]:
    """Return whether each shuffle that includes `column` is a packed shuffle."""
    return ["_last_place" in columns for columns in shuffles if column in columns]


def with_march_partitions(df):
    return df.withColumns(
        {
            "year": F.lit(2024),
            "month": F.lit(3),
            "day": (F.col("id") % 3 + 1).cast("int"),
        }
    )


@pytest.mark.parametrize("copies", [1, 30_000])
def test_packed_shuffle_preserves_values_and_partitions_by_task(spark, copies):
    schema = "text STRING, price DECIMAL(27, 18), weight DOUBLE, flag BOOLEAN, time TIMESTAMP_NTZ, day DATE, task INT"
    samples = [
        (
            "Crêpe 紺",
            Decimal("-123456789.000000000000000001"),
            -0.0,
            True,
            datetime(2024, 3, 10, 2, 30),
            date.min,
            2,
        ),
        ("", Decimal(0), 0.0, False, datetime(1, 1, 1), date.max, 2),
        (None, None, None, None, None, None, 2),
        (None, None, float("nan"), None, None, None, 0),
    ]
    df = (
        create_df(spark, schema, samples)
        .coalesce(1)
        .withColumn("id", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    )
    shuffled_df = packing.packed_shuffle(df, "task", 3).where(
        F.col("task") == F.spark_partition_id()
    )
    string_columns = [F.col(name).cast("string") for name in df.columns]
    assert dict(shuffled_df.dtypes) == dict(df.dtypes)
    assert values(shuffled_df.select(string_columns)) == values(
        df.select(string_columns)
    )


def test_large_sales_load_uses_one_packed_shuffle_per_table(
    lake, as_if_many, writes, shuffles_of
):
    append_raw(lake, ONLINE, order(1, invoice_date=on(1)))
    refresh(lake, FACT_SALES)
    append_raw(
        lake,
        ONLINE,
        order(2, invoice_date=on(1), unit_price="8"),
        order(3, invoice_date=on(2), unit_price="9"),
    )
    writes.clear()
    refresh(lake, FACT_SALES)
    for name in (clean_table(ONLINE), FACT_SALES):
        new_partition_df, _corrected_df = (
            df
            for path, df in writes
            if path.startswith(lake.table(name).path + "/write_id")
        )
        assert get_packed_shuffle_flags(
            shuffles_of(new_partition_df), "unit_price"
        ) == [True]
        assert read_table_rows(lake, name, "day", "unit_price") == [(1, 8), (2, 9)]


def test_large_compaction_uses_packed_shuffle(
    spark, tmp_path, as_if_many, writes, shuffles_of
):
    target = Table(spark, tmp_path, daily=True)
    for start_id in (0, 30):
        fragmented_snapshot = target.append(
            with_march_partitions(spark.range(start_id, start_id + 30))
        )
    writes.clear()
    compacted_df = compact(fragmented_snapshot).read()
    assert (len(compacted_df.inputFiles()), values(compacted_df)) == (
        3,
        values(fragmented_snapshot.read()),
    )
    assert get_packed_shuffle_flags(
        shuffles_of(get_rows_written(target, writes)), "id"
    ) == [True]


def test_find_missing_ids_does_not_shuffle_individual_ids(spark, shuffles_of):
    id_rows = [
        (row_no,)
        for row_no in (None, -(2**63), -65, -1, 0, 1, 63, 64, 2**62, 2**63 - 1)
    ]
    df = create_df(spark, "row_no BIGINT", id_rows * 2)
    for offset in (0, 1):
        missing_df = relational.find_missing_ids(
            df, create_df(spark, "row_no BIGINT", [(2,), *id_rows[offset::2]]), "row_no"
        )
        assert ["row_no" in columns for columns in shuffles_of(missing_df)] == [False]
        assert values(missing_df) == id_rows[1 - offset :: 2]


def test_large_cross_partition_deduplication_uses_packed_shuffles(
    lake, as_if_many, writes, shuffles_of
):
    append_raw(
        lake,
        SHIPMENTS,
        make_shipment_row(1),
        make_shipment_row(2, ship_timestamp=on(5)),
        make_shipment_row(3, invoice_id="other"),
    )
    snapshot = refresh_clean_table(lake, SHIPMENTS_CLEANING).snapshot
    assert values(snapshot.read(), "row_no", "day") == [(2, 5), (3, 2)]
    assert get_packed_shuffle_flags(
        shuffles_of(get_rows_written(snapshot.table, writes)), "city"
    ) == [True, True]


def test_plan_across_days_returns_none_for_skewed_key(spark, as_if_many, monkeypatch):
    monkeypatch.setattr(day_plan, "ROWS_PER_TASK", 1000)
    df = spark.range(10_000).withColumn(
        "time", F.date_from_unix_date((F.col("id") % 100).cast("int"))
    )
    assert day_plan.plan_across_days(df, "time", ["id"]).size == 10_000
    assert (
        day_plan.plan_across_days(
            df.withColumn("id", F.greatest("id", F.lit(3000))), "time", ["id"]
        )
        is None
    )


def test_shipped_invoice_lines_are_aggregated_before_shuffle(lake, writes, shuffles_of):
    append_raw(lake, ONLINE, order(1), order(2, invoice_no="later", customer_id="8"))
    append_raw(lake, SHIPMENTS, make_shipment_row(1))
    refresh(lake, FACT_SHIPMENTS)
    append_raw(
        lake, SHIPMENTS, make_shipment_row(2, invoice_id="later", ship_timestamp=on(5))
    )
    writes.clear()
    refresh(lake, FACT_SHIPMENTS)
    assert read_table_rows(lake, FACT_SHIPMENTS, "day", "customer_id") == [
        (2, "7"),
        (5, "8"),
    ]
    line_columns = {"invoice_id", "customer_key", *facts.CUSTOMER_VERSION_COLUMNS}
    assert line_columns not in shuffles_of(
        get_rows_written(lake.table(FACT_SHIPMENTS), writes)
    )


def test_scratch_files_use_zstd_unless_session_sets_codec(spark):
    def get_scratch_codecs(session) -> set[str]:
        files = (
            file.removeprefix("file://")
            for file in materialize(session.range(0, 9, 1, 1)).inputFiles()
        )
        return {
            pq.read_metadata(file).row_group(0).column(0).compression for file in files
        }

    session = spark.newSession()
    assert get_scratch_codecs(session) == {"ZSTD"}
    session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    assert get_scratch_codecs(session) == {"GZIP"}


def test_lineage_counts_builds_large_tables_with_packed_shuffles(
    spark, tmp_path, as_if_many, writes, shuffles_of
):
    orders = [
        order(1),
        order(1),
        order(2, invoice_no="other"),
        order(3, invoice_date="never"),
    ]
    lineage_df = lineage_counts(
        spark, write_archive(tmp_path / "archive", {ONLINE.archive_table: orders})
    )
    counts = dict(
        values(
            lineage_df.where("entity IN ('online', 'fact_sales')"), "layer", "row_count"
        )
    )
    assert counts == {"Landing": 4, "Bronze": 3, "Silver": 2, "Gold": 2}
    written_dfs = (
        df
        for path, df in writes
        if "/silver/online/" in path or "/gold/fact_sales/" in path
    )
    assert [
        get_packed_shuffle_flags(shuffles_of(df), "unit_price") for df in written_dfs
    ] == [[True], [True]]


@pytest.mark.parametrize("copies", [1, 12_000])
def test_compressed_shuffle_preserves_values_and_partitions_by_task(spark, copies):
    schema = "text BINARY, price DECIMAL(27, 18), weight DOUBLE, flag BOOLEAN, time TIMESTAMP_NTZ, day DATE, task INT"
    samples = [
        (
            "紺".encode(),
            Decimal("-9.000000000000000001"),
            -0.0,
            True,
            datetime(2024, 3, 10, 2, 30),
            date.min,
            2,
        ),
        (b"", Decimal(0), 0.0, False, datetime(1, 1, 1), date.max, 2),
        # Synthetic invalid UTF-8 to simulate corrupted text.
        (b"\xff\x00", None, None, None, datetime.max, None, 2),
        (None, None, float("nan"), None, None, None, 0),
    ]
    df = (
        create_df(spark, schema, samples)
        .coalesce(1)
        .withColumn("id", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    )
    df = df.withColumn("text", F.col("text").cast("string"))
    shuffled_df = packing.compressed_shuffle(df, "task", 3).where(
        F.col("task") == F.spark_partition_id()
    )
    hex_columns = [F.hex(F.col(name).cast("string")) for name in df.columns]
    assert dict(shuffled_df.dtypes) == dict(df.dtypes)
    assert values(shuffled_df.select(hex_columns)) == values(df.select(hex_columns))


@pytest.mark.parametrize(("lying_by", "files"), [("row_no", 10), ("day", 11)])
def test_large_unclustered_or_late_load_uses_compressed_shuffle(
    spark, tmp_path, as_if_many, shuffles_of, lying_by, files
):
    days = [*range(1, 11)] * 10
    orders = [
        order(n, invoice_date=on(day), landed_at=datetime(2024, 3, day))
        for n, day in enumerate(days)
    ]
    orders += [order(100, invoice_date=on(1), landed_at=datetime(2024, 9, 1))] * 2
    raw_df = to_raw(
        create_df(spark, ONLINE.layout(), [row.values() for row in orders]), ONLINE
    )
    target = Table(spark, tmp_path, daily=True)
    repartitioned_df = repartition_raw_rows(
        target, raw_df.repartition(5, lying_by).localCheckpoint()
    )
    assert shuffles_of(repartitioned_df) == [{day_plan.TASK_COLUMN, "_parcel"}]
    written_df = target.append(repartitioned_df).read()
    assert (written_df.dtypes, values(written_df), len(written_df.inputFiles())) == (
        raw_df.dtypes,
        values(raw_df),
        files,
    )


def test_heavily_duplicated_raw_row_is_spread_across_tasks(
    spark, tmp_path, as_if_many, monkeypatch
):
    monkeypatch.setattr(day_plan, "ROWS_PER_TASK", 1000)
    single_row_df = to_raw(
        create_df(
            spark, ONLINE.layout(), [order(1, landed_at=datetime(2024, 9, 1)).values()]
        ),
        ONLINE,
    )
    duplicates_df = (
        spark.range(0, 4000, 1, 16).crossJoin(F.broadcast(single_row_df)).drop("id")
    )
    repartitioned_df = repartition_raw_rows(
        Table(spark, tmp_path, daily=True), duplicates_df
    )
    task_sizes = [
        size
        for _, size in repartitioned_df.groupBy(day_plan.TASK_COLUMN).count().collect()
    ]
    assert sum(task_sizes) == 4000 and max(task_sizes) <= 2000


@pytest.mark.parametrize("updated", [0, 10])
def test_bulk_inserts_skip_merge_join(
    spark, tmp_path, as_if_many, writes, shuffles_of, updated
):
    target = Table(spark, tmp_path, daily=True)
    target.append(
        with_march_partitions(spark.range(30)).withColumn("is_new", F.lit(False))
    )
    writes.clear()
    merged = merge.upsert(
        target,
        with_march_partitions(spark.range(30 - updated, 90)).withColumn(
            "is_new", F.lit(True)
        ),
        ["id"],
    )
    assert merged.metrics == {"inserted": 60, "updated": updated, "deleted": 0}
    assert values(merged.read(), "id", "is_new") == [
        (row_id, row_id >= 30 - updated) for row_id in range(90)
    ]
    shuffles = shuffles_of(get_rows_written(target, writes))
    assert sorted(get_packed_shuffle_flags(shuffles, "is_new")) == (
        [False, True] if updated else [True]
    )
    assert get_packed_shuffle_flags(shuffles, "_action") == []


def test_only_purchases_without_city_are_joined_to_shipments(lake, monkeypatch):
    orders = [
        order(1, stock_code="A"),
        order(2, stock_code="B"),
        order(3, invoice_no="own", stock_code="C"),
    ]
    append_raw(lake, ONLINE, *orders)
    append_raw(
        lake, SHIPMENTS, make_shipment_row(1), make_shipment_row(2, invoice_id="own")
    )
    refresh(lake, DIM_CUSTOMER)
    original_with_destination = facts._with_destination
    joined_invoices = []

    def with_destination_spy(purchases_df, shipments_df):
        joined_invoices.extend(values(purchases_df, "invoice_id"))
        return original_with_destination(purchases_df, shipments_df)

    monkeypatch.setattr(facts, "_with_destination", with_destination_spy)
    sales_df = (
        lake.table(clean_table(ONLINE))
        .read()
        .withColumn("city", F.when(F.col("product_id") != "A", "Ébury"))
    )
    fact_df = facts.build_sales_fact_by_day(
        sales_df,
        lake.table(clean_table(SHIPMENTS)).read(),
        lake.table(DIM_CUSTOMER).read(),
    )
    assert values(fact_df, "product_id", "city") == [
        ("A", "Corley"),
        ("B", "Ébury"),
        ("C", "Ébury"),
    ]
    assert joined_invoices == [(orders[0]["invoice_no"],)]


def test_large_shipment_load_is_partitioned_with_packed_shuffle(
    lake, as_if_many, writes, shuffles_of
):
    append_raw(lake, ONLINE, order(1))
    append_raw(
        lake,
        SHIPMENTS,
        make_shipment_row(1),
        make_shipment_row(2, invoice_id="unsold", ship_timestamp=on(5)),
    )
    refresh(lake, FACT_SHIPMENTS)
    assert read_table_rows(lake, FACT_SHIPMENTS, "day", "has_sale", "customer_id") == [
        (2, True, "7"),
        (5, False, "Unknown"),
    ]
    assert get_packed_shuffle_flags(
        shuffles_of(get_rows_written(lake.table(FACT_SHIPMENTS), writes)), "has_sale"
    ) == [True]


def test_large_sales_load_is_shuffled_once_for_customer_history(
    lake, as_if_many, writes, shuffles_of
):
    append_raw(
        lake,
        ONLINE,
        *(
            order(day, invoice_date=on(day), country=str(day // 2))
            for day in range(1, 5)
        ),
    )
    refresh(lake, DIM_CUSTOMER)
    expected_versions = [("0", False), ("1", False), ("2", True), ("Unknown", True)]
    assert (
        read_table_rows(lake, DIM_CUSTOMER, "country", "is_current")
        == expected_versions
    )
    assert get_packed_shuffle_flags(
        shuffles_of(get_rows_written(lake.table(DIM_CUSTOMER), writes)),
        day_plan.TASK_COLUMN,
    ) == [True]


def test_large_load_rebuilds_history_only_for_affected_customers(
    lake, as_if_large, monkeypatch
):
    append_raw(lake, ONLINE, order(1), order(2, invoice_no="other", customer_id="8"))
    refresh(lake, DIM_CUSTOMER)
    original_observations = dimensions.customer_observations
    processed_customers = []

    def observations_spy(sales_df):
        processed_customers.extend(values(sales_df, "customer_id"))
        return original_observations(sales_df)

    monkeypatch.setattr(dimensions, "customer_observations", observations_spy)
    append_raw(lake, ONLINE, order(3, invoice_date=on(5), country="Sudland"))
    refresh(lake, DIM_CUSTOMER)
    assert processed_customers == [("7",), ("7",)]
    assert read_table_rows(lake, DIM_CUSTOMER, "customer_id") == [
        ("7",),
        ("7",),
        ("8",),
        ("Unknown",),
    ]


def test_order_status_update_does_not_shuffle_order_lines(lake, writes, shuffles_of):
    append_raw(
        lake,
        ONLINE,
        order(1),
        order(2, stock_code="other"),
        order(3, invoice_no="waiting"),
    )
    refresh_clean_tables(lake)
    marts.ORDER_MART.run(lake)
    append_raw(lake, SHIPMENTS, make_shipment_row(1))
    refresh_clean_tables(lake)
    writes.clear()
    marts.ORDER_MART.run(lake)
    assert values(marts.get_order_status(lake), "status") == [
        ("on_time",),
        ("pending",),
    ]
    (changes_df,) = (df for _, df in writes if "_action" in df.columns)
    assert get_packed_shuffle_flags(shuffles_of(changes_df), "order_timestamp") == []


def test_summary_shuffles_invoices_and_customer_versions_separately(spark, shuffles_of):
    schema = "invoice_id STRING, customer_id STRING, customer_valid_from DATE, total_amount DECIMAL(23, 2)"
    rows = [
        ("1", "7", date.min, Decimal(2)),
        ("1", "7", date.max, Decimal(3)),
        (None, "7", date.min, None),
    ]
    sales_df = create_df(spark, schema, rows)
    summary_df = facts.headline_summary(sales_df)
    assert not any(
        {"invoice_id", "customer_id"} <= columns for columns in shuffles_of(summary_df)
    )
    assert [dtype for _, dtype in summary_df.dtypes] == [
        "decimal(38,2)",
        "bigint",
        "bigint",
    ]
    assert (values(summary_df), values(facts.headline_summary(sales_df.limit(0)))) == (
        [(5, 1, 2)],
        [(None, 0, 0)],
    )
