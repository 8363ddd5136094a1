"""Multi-batch backfills that report the state of the stored tables after each load.

Each load ends at a cutoff date (exclusive), and the final load covers the remaining data. These jobs reproduce
the lake's point-in-time state using the same incremental merges that run in production.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import cast_decimals_to_double
from tillhouse.model.facts import CUSTOMER_VERSION_COLUMNS
from tillhouse.model.silver import LINE_KEY
from tillhouse.operators.compaction import compact
from tillhouse.operators.relational import union_all
from tillhouse.plans.backfill import load_clean_tables, load_raw_tables, load_star
from tillhouse.plans.gold import control_totals, refresh_star
from tillhouse.plans.lake import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_INVENTORY,
    FACT_SALES,
    FACT_SHIPMENTS,
    Lake,
    raw_table,
)
from tillhouse.plans.maintenance import get_commit_history, diff_versions
from tillhouse.plans.steps import require_success
from tillhouse.sources.archive import Archive
from tillhouse.sources.feeds import (
    FEEDS,
    ONLINE,
    POS,
    SALES_FEEDS,
    SHIPMENTS,
    WAREHOUSE,
    Feed,
)

MID_YEAR = date(2024, 7, 1)
SEASON_CUTOFFS = (date(2024, 5, 1), date(2024, 11, 1))
QUARTER_STARTS = (
    date(2024, 1, 1),
    date(2024, 4, 1),
    MID_YEAR,
    date(2024, 10, 1),
    date(2025, 1, 1),
)


def union_with_sequence(
    reports: Iterable[DataFrame], sequence_column: str
) -> DataFrame:
    """Union the reports, prepending a `sequence_column` that numbers them from 1."""
    return union_all(
        report.select(F.lit(number).alias(sequence_column), "*")
        for number, report in enumerate(reports, 1)
    )


def _capture_state_per_load(
    spark: SparkSession,
    table_name: str,
    loads: Sequence[tuple[Archive, Sequence[Feed]]],
    also: Sequence[str] = (),
) -> DataFrame:
    lake, states = Lake(spark), []
    for batch, feeds in loads:
        load_star(lake, batch, feeds, [*also, table_name])
        states.append(lake.table(table_name).read())
    return union_with_sequence(states, "load_no")


def gold_dim_customer_incremental(
    spark: SparkSession, archive_dir: str, cutoffs: Sequence[date] = SEASON_CUTOFFS
) -> DataFrame:
    """Return the customer dimension after each load. Late-arriving sales split versions, and corrections remove them."""
    batches = Archive(spark, archive_dir).split(cutoffs)
    return _capture_state_per_load(
        spark, DIM_CUSTOMER, [(batch, SALES_FEEDS) for batch in batches]
    )


def dim_product_incremental(
    spark: SparkSession, archive_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Return the product dimension at `cutoff`, after loading later online data, and after later POS and warehouse data."""
    initial, remaining = Archive(spark, archive_dir).split([cutoff])
    loads = [
        (initial, [ONLINE, POS, WAREHOUSE]),
        (remaining, [ONLINE]),
        (remaining, [POS, WAREHOUSE]),
    ]
    return _capture_state_per_load(spark, DIM_PRODUCT, loads)


def fact_sales_incremental(
    spark: SparkSession, archive_dir: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Report monthly sales by channel and city at `cutoff`, after loading later sales, and after later shipments."""
    initial, remaining = Archive(spark, archive_dir).split([cutoff])
    loads = [
        (initial, [*SALES_FEEDS, SHIPMENTS]),
        (remaining, SALES_FEEDS),
        (remaining, [SHIPMENTS]),
    ]
    states = _capture_state_per_load(spark, FACT_SALES, loads)
    totals = states.groupBy("load_no", "year", "month", "source_channel", "city").agg(
        F.count("*").alias("line_count"),
        F.count_distinct(*CUSTOMER_VERSION_COLUMNS).alias("customer_versions"),
        F.sum("total_amount").alias("revenue"),
    )
    return cast_decimals_to_double(totals)


def fact_shipments_incremental(
    spark: SparkSession, archive_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Return the shipment fact at `cutoff`, after loading later shipments, and after later sales resolve their customers."""
    initial, remaining = Archive(spark, archive_dir).split([cutoff])
    loads = [
        (initial, [*SALES_FEEDS, SHIPMENTS]),
        (remaining, [SHIPMENTS]),
        (remaining, SALES_FEEDS),
    ]
    return _capture_state_per_load(spark, FACT_SHIPMENTS, loads)


def fact_inventory_incremental(
    spark: SparkSession, archive_dir: str, cutoffs: Sequence[date] = SEASON_CUTOFFS
) -> DataFrame:
    """Return the inventory fact after each load. A reissued movement replaces its existing row, even if its date changed."""
    batches = Archive(spark, archive_dir).split(cutoffs)
    return _capture_state_per_load(
        spark,
        FACT_INVENTORY,
        [(batch, [WAREHOUSE]) for batch in batches],
        also=[DIM_PRODUCT],
    )


def gold_layer_run(
    spark: SparkSession,
    archive_dir: str,
    cutoff: date = MID_YEAR,
    lake_dir: str | None = None,
) -> DataFrame:
    """Return control totals for three star schema refreshes: up to `cutoff`, the remaining data, and a no-op run.

    The second refresh stops after the dimensions and is then resumed, simulating recovery from an outage.
    These loads are large and infrequent enough to justify compacting after every merge.
    """
    lake = Lake(spark, lake_dir, crowded_writes=2)
    initial, remaining = Archive(spark, archive_dir).split([cutoff])
    initial_run = load_star(lake, initial)
    load_star(lake, remaining, FEEDS, DIMENSIONS)
    resumed_run = require_success(refresh_star(lake))
    noop_run = require_success(refresh_star(lake))
    return union_with_sequence(
        map(control_totals, [initial_run, resumed_run, noop_run]), "run_no"
    )


def silver_version_diff(
    spark: SparkSession, archive_dir: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Return the online order lines inserted, or updated in price or customer, by rows landing on or after `cutoff`."""
    lake = Lake(spark)
    batches = Archive(spark, archive_dir).split([cutoff])
    before, after = (
        load_clean_tables(lake, batch, [ONLINE])[0].snapshot for batch in batches
    )
    return cast_decimals_to_double(
        diff_versions(before, after, LINE_KEY, ["unit_price", "customer_id"])
    )


def table_history(
    spark: SparkSession, archive_dir: str, cutoffs: Sequence[date] = QUARTER_STARTS
) -> DataFrame:
    """Return the last five commits of the raw online table, after one append per load and a compaction."""
    lake = Lake(spark)
    for batch in Archive(spark, archive_dir).split(cutoffs):
        load_raw_tables(lake, batch, [ONLINE])
    return get_commit_history(compact(lake.table(raw_table(ONLINE)).latest())).drop(
        "committed_at"
    )
