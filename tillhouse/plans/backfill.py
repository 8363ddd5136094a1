"""Backfill a lake from the feed archive instead of the landing zone.

Each function named after a table writes that table and its upstream dependencies, then returns it.
Rerunning with the same `lake_dir` merges into the existing tables; without one, a temporary lake is used.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import cast_decimals_to_double
from tillhouse.model.bronze import to_raw, normalize_raw_values
from tillhouse.model.dimensions import build_continuous_calendar
from tillhouse.model.silver import CLEANING_RULES, LINE_KEY, POS_CLEANING, clean
from tillhouse.operators.relational import latest_per_key, lookup_join
from tillhouse.plans.bronze import repartition_raw_rows
from tillhouse.plans.gold import refresh_star
from tillhouse.plans.lake import (
    CALENDAR,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_INVENTORY,
    FACT_SALES,
    FACT_SHIPMENTS,
    KPI_SUMMARY,
    STAR_TABLES,
    Lake,
    clean_table,
    raw_table,
)
from tillhouse.plans.silver import (
    refresh_clean_table,
    refresh_clean_tables,
    upsert_raw_rows,
)
from tillhouse.plans.star import open_star
from tillhouse.plans.steps import (
    Outcome,
    run_post_load_maintenance,
    require_success,
    run_jobs_concurrently,
)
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
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import collect_day_partitions


def load_raw_tables(
    lake: Lake, archive: Archive, feeds: Sequence[Feed] = FEEDS
) -> list[Outcome]:
    """Append the archived rows missing from the raw tables, regardless of when they landed."""

    @scratch_scope()
    def load_feed(feed: Feed) -> Outcome:
        snapshot = lake.table(raw_table(feed)).latest()
        raw_df = to_raw(archive.checked_feed(feed), feed)
        if snapshot.exists:
            raw_df = materialize(
                _find_missing_rows(
                    raw_df, snapshot.read(collect_day_partitions(raw_df))
                )
            )
            if raw_df.isEmpty():
                return Outcome(raw_table(feed), snapshot, skipped=True)
        return Outcome(
            raw_table(feed),
            run_post_load_maintenance(
                snapshot.commit("append", repartition_raw_rows(snapshot.table, raw_df))
            ),
        )

    return require_success(
        run_jobs_concurrently(
            lake.spark, {raw_table(feed): partial(load_feed, feed) for feed in feeds}
        )
    )


def load_clean_tables(
    lake: Lake, archive: Archive, feeds: Sequence[Feed] = FEEDS
) -> list[Outcome]:
    """Upsert archived rows directly into the clean tables, using the archive as the raw layer."""

    def load_feed(feed: Feed) -> Outcome:
        raw_df = normalize_raw_values(archive.checked_feed(feed), feed)
        snapshot = upsert_raw_rows(
            lake.table(clean_table(feed)), raw_df, CLEANING_RULES[feed.name]
        )
        return Outcome(clean_table(feed), run_post_load_maintenance(snapshot))

    return require_success(
        run_jobs_concurrently(
            lake.spark, {clean_table(feed): partial(load_feed, feed) for feed in feeds}
        )
    )


def load_star(
    lake: Lake,
    archive: Archive,
    feeds: Sequence[Feed] = FEEDS,
    tables: Sequence[str] = STAR_TABLES,
) -> list[Outcome]:
    """Load `feeds` into the clean tables and refresh `tables` from them."""
    load_clean_tables(lake, archive, feeds)
    return require_success(refresh_star(lake, tables))


def load_all_layers(
    lake: Lake,
    archive: Archive,
    feeds: Sequence[Feed] = FEEDS,
    tables: Sequence[str] = STAR_TABLES,
) -> list[Outcome]:
    """Like `load_star`, but load through the raw tables so the lake can later be replayed or restated."""
    load_raw_tables(lake, archive, feeds)
    require_success(refresh_clean_tables(lake, feeds))
    return require_success(refresh_star(lake, tables))


def _find_missing_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the source rows missing from the target, like `exceptAll` but comparing on `row_no` only."""
    signed_df = source_df.select("row_no", F.lit(1).alias("copies")).union(
        target_df.select("row_no", F.lit(-1))
    )
    missing_counts_df = (
        signed_df.groupBy("row_no")
        .agg(F.sum("copies").alias("_copies"))
        .where("_copies > 0")
    )
    deduplicated_df = latest_per_key(
        lookup_join(source_df, materialize(missing_counts_df), ["row_no"], "inner"),
        ["row_no"],
        ["row_no"],
    )
    return deduplicated_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))
    ).select(*source_df.columns)


def _backfill_silver(
    spark: SparkSession, archive_dir: str, lake_dir: str | None, feed: Feed
) -> DataFrame:
    lake = Lake(spark, lake_dir, indexed=bool(lake_dir))
    load_raw_tables(lake, Archive(spark, archive_dir), [feed])
    return cast_decimals_to_double(
        refresh_clean_table(lake, CLEANING_RULES[feed.name]).snapshot.read()
    )


def _backfill_gold(
    spark: SparkSession,
    archive_dir: str,
    lake_dir: str | None,
    feeds: Sequence[Feed],
    *tables: str
) -> DataFrame:
    lake = Lake(spark, lake_dir, indexed=bool(lake_dir))
    load_star(lake, Archive(spark, archive_dir), feeds, tables)
    return cast_decimals_to_double(lake.table(tables[-1]).read())


def silver_online(
    spark: SparkSession, archive_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill online order lines in the common sales schema, keeping the latest correction of each line."""
    return _backfill_silver(spark, archive_dir, lake_dir, ONLINE)


def silver_pos(
    spark: SparkSession, archive_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill POS bill lines in the common sales schema, excluding invalid quantities and prices."""
    return _backfill_silver(spark, archive_dir, lake_dir, POS)


def silver_warehouse(
    spark: SparkSession, archive_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the latest version of each warehouse movement that references a product."""
    return _backfill_silver(spark, archive_dir, lake_dir, WAREHOUSE)


def silver_shipments(
    spark: SparkSession, archive_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the latest shipment for each invoice."""
    return _backfill_silver(spark, archive_dir, lake_dir, SHIPMENTS)


def silver_passthrough_columns(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each clean POS line with the raw columns no cleaning rule uses, from the row kept by deduplication."""
    raw_df = to_raw(Archive(spark, archive_dir).feed(POS), POS)
    passthrough_columns = POS_CLEANING.unused_columns(raw_df)
    return clean(raw_df, POS_CLEANING, carry=passthrough_columns).select(
        *LINE_KEY, "row_no", *passthrough_columns
    )


def gold_dim_product(
    spark: SparkSession, archive_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the product dimension, conformed across the online, POS and warehouse feeds."""
    return _backfill_gold(
        spark, archive_dir, lake_dir, [*SALES_FEEDS, WAREHOUSE], DIM_PRODUCT
    )


def gold_dim_customer(
    spark: SparkSession, archive_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the customer dimension with SCD Type 2 address history derived from sales."""
    return _backfill_gold(spark, archive_dir, lake_dir, SALES_FEEDS, DIM_CUSTOMER)


def gold_dim_date(
    spark: SparkSession, archive_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the date dimension with every date that has sales in either channel."""
    return _backfill_gold(spark, archive_dir, lake_dir, SALES_FEEDS, DIM_DATE)


def dim_date_continuous(
    spark: SparkSession, path: str, lake_dir: str | None = None
) -> DataFrame:
    """Build a date dimension without gaps, so that days without sales can be reported."""
    calendar_df = build_continuous_calendar(open_star(spark, path).dates())
    return Lake(spark, lake_dir).table(CALENDAR).overwrite(calendar_df).read()


def gold_fact_sales(
    spark: SparkSession, archive_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill sales lines from both channels, keyed to their product and the customer version at the time of sale."""
    return _backfill_gold(spark, archive_dir, lake_dir, FEEDS, *DIMENSIONS, FACT_SALES)


def gold_fact_inventory(
    spark: SparkSession, archive_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill warehouse movements, keyed to their product and date."""
    return _backfill_gold(
        spark,
        archive_dir,
        lake_dir,
        [*SALES_FEEDS, WAREHOUSE],
        DIM_PRODUCT,
        FACT_INVENTORY,
    )


def gold_fact_shipments(
    spark: SparkSession, archive_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill shipments with their delivery time in days and the customer of the shipped invoice."""
    return _backfill_gold(
        spark, archive_dir, lake_dir, [*SALES_FEEDS, SHIPMENTS], FACT_SHIPMENTS
    ).drop("customer_valid_from")


def gold_kpi_summary(
    spark: SparkSession, archive_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the single-row KPI summary: total revenue, orders and customers."""
    return _backfill_gold(spark, archive_dir, lake_dir, SALES_FEEDS, KPI_SUMMARY)
