"""Tests that query plans scale to a large cluster and that skewed keys are distributed across tasks."""

import inspect
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillhouse.catalog import EXACT_REPORTS
from tillhouse.model.facts import sales_fact
from tillhouse.operators import pairs
from tillhouse.operators.history import versions
from tillhouse.operators.relational import lookup_join
from tillhouse.operators.timeline import with_adjacent_rows, with_position
from tillhouse.plans.star import StoredStar
from tillhouse.reports import baskets, fulfilment, kpis
from tillhouse.sources.feeds import SHIPMENTS
from tillhouse.sources.scratch import get_checkpoint_dir
from tillhouse.sources.table import Table

ROW_COUNT = 60_000
# Lower the thresholds so Spark treats the test data as too large for a single task or a broadcast join.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def one_busy_customer(spark):
    """Skewed data: a single customer with a purchase every two minutes, alternating between two cities."""
    event_time = F.timestamp_add(
        "minute", F.col("id") * 2, F.lit("2024-01-01").cast("timestamp_ntz")
    )
    purchase_columns = {
        "key": F.lit("7"),
        "valid_from": event_time,
        "city": F.col("id") % 2,
    }
    return spark.range(0, ROW_COUNT, numPartitions=8).withColumns(purchase_columns)


def get_max_task_share(df, column: str) -> float:
    """Return the largest fraction of rows output by one final-stage task. Selects `column` so it is not pruned."""
    partition_ids = (
        df.select(F.spark_partition_id().alias("task"), column).toPandas().task
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize(
    "report",
    [report for report in EXACT_REPORTS if report.__module__ != baskets.__name__],
)
def test_reports_avoid_cross_joins_and_python_udfs(spark, sample_lake, plan_of, report):
    plan = plan_of(inspect.unwrap(report)(spark, sample_lake.root))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)


def test_archive_report_prunes_columns_and_deduplicates_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(kpis.kpi_sales_channel(spark, sample_dir), "formatted")
    online_columns, _pos_columns = (
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    )
    assert online_columns == {
        "row_no",
        "invoice_no",
        "stock_code",
        "quantity",
        "invoice_date",
        "unit_price",
    }
    assert plan.count("row_number(), 1, Partial") == 2


def test_lake_report_prunes_columns(spark, sample_lake, plan_of):
    plan = plan_of(kpis.kpi_seasonal_demand(spark, sample_lake.root), "formatted")
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "total_amount:decimal(23,2)"
    ]


def test_orders_are_aggregated_before_joining_shipments(spark, sample_lake, plan_of):
    plan = plan_of(fulfilment.pending_shipments(spark, sample_lake.root))
    assert plan.index("Join") < plan.index("Aggregate")


def test_sales_fact_scans_sales_once_without_sorting_by_customer(
    sample_lake, configured, plan_of
):
    configured(LARGE_SCALE_CONF)
    star = StoredStar(sample_lake)
    plan = plan_of(sales_fact(star.sales(), star.clean(SHIPMENTS), star.customers()))
    assert len(re.findall(r"FileScan parquet \[[^]]*order_timestamp", plan)) == 2
    assert plan.count("Exchange hashpartitioning") <= 6
    assert "Window" not in plan


def test_report_leaves_only_its_result_in_checkpoint_dir(spark, messy_dir):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    before = set(checkpoint_dir.iterdir())
    groups_df = baskets.product_affinity_groups(spark, messy_dir)
    (result_dir,) = set(checkpoint_dir.iterdir()) - before
    assert all(result_dir.name in file for file in groups_df.inputFiles())


def test_lookup_join_against_aggregate_uses_skew_join(spark, configured, plan_of):
    configured(LARGE_SCALE_CONF)
    skewed_df = spark.range(0, ROW_COUNT, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 1000)
    )
    joined_df = lookup_join(
        skewed_df.withColumn("noise", F.xxhash64("id")),
        skewed_df.groupBy("key").count(),
        ["key"],
    )
    assert len(joined_df.collect()) == ROW_COUNT
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    ("operator", "column"),
    [
        (lambda df: versions(df, "key", ["city"]), "valid_to"),
        (lambda df: with_position(df, "key", "valid_from"), "position"),
        (lambda df: with_adjacent_rows(df, "key", ["valid_from"]), "next.id"),
    ],
)
def test_each_task_processes_less_than_half_of_skewed_key(
    configured, one_busy_customer, operator, column
):
    configured(LARGE_SCALE_CONF)
    assert get_max_task_share(operator(one_busy_customer), column) < 0.5


def test_skewed_partition_is_written_by_multiple_tasks(
    spark, tmp_path, configured, one_busy_customer
):
    configured(LARGE_SCALE_CONF)
    partition_columns = {
        "year": F.lit(2024),
        "month": F.lit(1),
        "day": F.when(F.col("id") < 10, 1).otherwise(2),
    }
    files = (
        Table(spark, tmp_path, daily=True)
        .append(one_busy_customer.withColumns(partition_columns))
        .read()
        .inputFiles()
    )
    assert sum("day=1" in file for file in files) == 1
    assert sum("day=2" in file for file in files) > 3


def test_association_rules_avoid_pair_explosion_on_large_basket(spark):
    """Generating all pairs for the single large invoice would produce 800 million rows."""
    num_products = 40_000
    large_basket_df = spark.range(num_products).select(
        F.lit("huge").alias("invoice_id"), "id"
    )
    # Products 2n and 2n + 1 also co-occur in four small invoices.
    small_baskets_df = spark.range(4 * num_products).select(
        F.floor(F.col("id") / 2).cast("string"), F.col("id") % num_products
    )
    sales_df = large_basket_df.union(small_baskets_df).select(
        "invoice_id", F.col("id").cast("string").alias("product_id")
    )
    rule_counts_df = (
        baskets.association_rules(sales_df).groupBy("baskets", "confidence").count()
    )
    assert [tuple(row) for row in rule_counts_df.collect()] == [(5, 1.0, num_products)]


@pytest.mark.parametrize("small_invoices", [0, 4])
def test_top_product_pairs_avoid_pair_explosion_on_large_basket(
    spark, monkeypatch, small_invoices
):
    """All products tie on frequency, as do all the top pairs."""
    num_products = 40_000
    original_pairs_across = pairs._pairs_across
    pair_counts = []

    def spy_pairs_across(left, right, block):
        pair_counts.append(left.count() * right.count())
        assert sum(pair_counts) <= 2 * num_products
        return original_pairs_across(left, right, block)

    monkeypatch.setattr(pairs, "_pairs_across", spy_pairs_across)
    large_basket_df = spark.range(num_products).select(
        F.lit("huge").alias("invoice_id"), F.col("id").alias("product_id")
    )
    lines_df = spark.range(small_invoices * num_products)
    small_baskets_df = lines_df.select(
        F.floor(F.col("id") / 2).cast("string"), F.col("id") % num_products
    )
    products_df = large_basket_df.select(
        "product_id", F.format_string("%05d", "product_id").alias("product_description")
    )
    top_pairs = sorted(
        baskets.top_product_pairs(
            large_basket_df.union(small_baskets_df), products_df
        ).collect()
    )
    expected = [
        (2 * n, 2 * n + 1, 5) if small_invoices else (0, n + 1, 1) for n in range(5)
    ]
    assert [
        (int(row.item_a), int(row.item_b), row.frequency) for row in top_pairs
    ] == expected
