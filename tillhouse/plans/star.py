"""Reporting interface to the star schema, either stored in a lake or computed on the fly from a feed archive.

Both implementations return the same results. The lake-backed one reads materialized tables. The archive-backed one
needs no prior load, which suits ad hoc queries, and computes only the parts of the model that a query uses.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import dimensions, facts
from tillhouse.model.bronze import normalize_raw_values
from tillhouse.model.silver import (
    CLEANING_RULES,
    union_sales_channels,
    clean,
    plan_cleaning_partitions,
)
from tillhouse.operators.day_plan import TASK_COLUMN
from tillhouse.operators.history import build_agg_columns
from tillhouse.plans.lake import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_INVENTORY,
    FACT_SALES,
    FACT_SHIPMENTS,
    KPI_SUMMARY,
    Lake,
    clean_table,
)
from tillhouse.sources.archive import Archive
from tillhouse.sources.feeds import ONLINE, POS, SHIPMENTS, WAREHOUSE, Feed
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import COMPACT_PARQUET_OPTIONS

_VERSION_AGGREGATIONS = {
    "lines": F.sum,
    "revenue": F.sum,
    "first_invoice": F.min,
    "last_invoice": F.max,
}


class Star(ABC):
    """Interface to the star schema datasets available to reports."""

    @abstractmethod
    def clean(self, feed: Feed) -> DataFrame:
        """Return a feed's clean table."""

    def sales(self) -> DataFrame:
        """Return the clean sales lines from both channels, including those without a product."""
        return union_sales_channels(self.clean(ONLINE), self.clean(POS))

    def keeping(self, *columns: str) -> "Star":
        """Return a star schema for a report that reads sales more than once and needs only these `columns`."""
        return self

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return the sales fact rows. Columns that require a lookup may be absent."""

    @abstractmethod
    def inventory(self) -> DataFrame:
        """Return the inventory fact."""

    @abstractmethod
    def deliveries(self) -> DataFrame:
        """Return the shipment fact rows. Columns that require a lookup may be absent."""

    @abstractmethod
    def products(self) -> DataFrame:
        """Return the product dimension."""

    @abstractmethod
    def customers(self) -> DataFrame:
        """Return the customer dimension."""

    @abstractmethod
    def dates(self) -> DataFrame:
        """Return the date dimension."""

    @abstractmethod
    def homes(self) -> DataFrame:
        """Return the city and country of each customer's current version."""

    @abstractmethod
    def placed_revenue(self, *columns: str) -> DataFrame:
        """Return rows whose `total_amount` matches the sales fact when summed by `city` and `columns`."""

    @abstractmethod
    def product_sales(self) -> DataFrame:
        """Return the description and summed `quantity` and `total_amount` of each product with sales."""

    @abstractmethod
    def product_stock(self) -> DataFrame:
        """Return the description, total `logged` quantity and `stock` of each product with inventory movements."""

    @abstractmethod
    def version_sales(self) -> DataFrame:
        """Return customer versions with their `lines`, `revenue` and min and max invoice IDs (null if there are no sales)."""


class StoredStar(Star):
    """Star schema pinned to a lake's most recently released snapshots. Later writes to the lake do not affect it."""

    def __init__(self, lake: Lake):
        self._tables = lake.released()
        if not self._tables:
            raise FileNotFoundError(f"{lake.root} has no complete star schema")
        self.versions = {
            name: snapshot.version for name, snapshot in self._tables.items()
        }

    def clean(self, feed: Feed) -> DataFrame:
        return self._tables[clean_table(feed)].read()

    def lines(self) -> DataFrame:
        return self._tables[FACT_SALES].read()

    def inventory(self) -> DataFrame:
        return self._tables[FACT_INVENTORY].read()

    def deliveries(self) -> DataFrame:
        return self._tables[FACT_SHIPMENTS].read()

    def products(self) -> DataFrame:
        return self._tables[DIM_PRODUCT].read()

    def customers(self) -> DataFrame:
        return self._tables[DIM_CUSTOMER].read()

    def dates(self) -> DataFrame:
        return self._tables[DIM_DATE].read()

    def summary(self) -> DataFrame:
        """Return the KPI summary row."""
        return self._tables[KPI_SUMMARY].read()

    def homes(self) -> DataFrame:
        return (
            self.customers()
            .where("is_current")
            .select("customer_id", *dimensions.ADDRESS_COLUMNS)
        )

    def placed_revenue(self, *columns: str) -> DataFrame:
        return self.lines().select("city", *columns, "total_amount")

    def product_sales(self) -> DataFrame:
        return self._per_product(self.lines(), _sales_measures())

    def product_stock(self) -> DataFrame:
        return self._per_product(self.inventory(), _stock_measures())

    def version_sales(self) -> DataFrame:
        totals = (
            _with_version_measures(self.lines())
            .groupBy(*facts.CUSTOMER_VERSION_COLUMNS)
            .agg(*build_agg_columns(_VERSION_AGGREGATIONS))
        )
        totals = totals.withColumnRenamed("customer_valid_from", "valid_from")
        return self.customers().join(
            totals, list(dimensions.CUSTOMER_VERSION_KEY), "left"
        )

    def _per_product(self, fact: DataFrame, measures: dict[str, Column]) -> DataFrame:
        # Aggregate before joining to avoid skew from best-selling products.
        totals = fact.groupBy("product_id").agg(
            *(F.sum(expr).alias(name) for name, expr in measures.items())
        )
        return self.products().join(totals, "product_id")


class ArchiveStar(Star):
    """Star schema computed on demand from a feed archive. Measures are aggregated while their dimension is built."""

    def __init__(self, archive: Archive, sales: DataFrame | None = None):
        """Pass `sales` to reuse the archive's clean sales if they have already been computed."""
        self._archive = archive
        self._sales = sales

    def clean(self, feed: Feed) -> DataFrame:
        return clean(
            normalize_raw_values(self._archive.feed(feed), feed),
            CLEANING_RULES[feed.name],
        )

    def sales(self) -> DataFrame:
        return super().sales() if self._sales is None else self._sales

    def keeping(self, *columns: str) -> "ArchiveStar":
        return ArchiveStar(self._archive, materialize(self.sales().select(*columns)))

    def lines(self) -> DataFrame:
        return facts.product_lines(self.sales())

    def sales_fact(self) -> DataFrame:
        """Build the sales fact with all lookups resolved, laid out for writing to a date-partitioned table."""
        sales = (
            union_sales_channels(*map(self._clean_by_day, (ONLINE, POS)))
            if self._sales is None
            else self._sales
        )
        sales = materialize(
            sales.drop("product_description", TASK_COLUMN), **COMPACT_PARQUET_OPTIONS
        )
        customers = materialize(dimensions.build_customer_dimension_partitioned(sales))
        return facts.build_sales_fact_by_day(sales, self.clean(SHIPMENTS), customers)

    def inventory(self) -> DataFrame:
        return facts.build_inventory_fact(self.clean(WAREHOUSE))

    def deliveries(self) -> DataFrame:
        return facts.with_delivery_days(self.clean(SHIPMENTS))

    def products(self) -> DataFrame:
        return dimensions.product_dimension(
            dimensions.get_product_names(self.sales(), self.clean(WAREHOUSE))
        )

    def customers(self) -> DataFrame:
        return dimensions.build_customer_dimension(self.sales())

    def dates(self) -> DataFrame:
        return dimensions.build_date_dimension(self.sales())

    def homes(self) -> DataFrame:
        return dimensions.get_latest_addresses(
            dimensions.customer_observations(self.sales())
        )

    def placed_revenue(self, *columns: str) -> DataFrame:
        orders = (
            self.lines()
            .groupBy("invoice_id", "city", *columns)
            .agg(F.sum("total_amount").alias("total_amount"))
        )
        return facts.fill_city_from_shipments(orders, self.clean(SHIPMENTS))

    def product_sales(self) -> DataFrame:
        product_names = dimensions.get_product_names(
            self.sales().withColumn("lines", F.lit(1)), self.clean(WAREHOUSE)
        )
        return dimensions.product_dimension(
            product_names, lines=F.col("lines"), **_sales_measures()
        ).where(F.col("lines") > 0)

    def product_stock(self) -> DataFrame:
        # Warehouse product names have the highest precedence, so the sales feeds do not need to be read.
        product_names = dimensions.get_warehouse_product_names(self.clean(WAREHOUSE))
        return dimensions.product_dimension(product_names, **_stock_measures())

    def version_sales(self) -> DataFrame:
        observations = dimensions.customer_observations(
            _with_version_measures(self.sales()), _VERSION_AGGREGATIONS
        )
        return dimensions.build_address_versions(observations, _VERSION_AGGREGATIONS)

    def _clean_by_day(self, feed: Feed) -> DataFrame:
        """Clean a feed's sales lines, nulling out product descriptions because the sales fact does not use them."""
        raw = normalize_raw_values(self._archive.feed(feed), feed)
        rules = CLEANING_RULES[feed.name]
        raw = raw.withColumn(
            rules.mapping["product_description"].column, F.lit(None).cast("string")
        )
        return clean(raw, rules, plan=plan_cleaning_partitions(raw, rules))


def open_star(spark: SparkSession, path: str) -> Star:
    """Open the star schema stored at `path`, falling back to reading `path` as a feed archive."""
    try:
        return StoredStar(Lake(spark, path))
    except FileNotFoundError:
        return ArchiveStar(Archive(spark, path))


def _sales_measures() -> dict[str, Column]:
    return {name: F.col(name) for name in ("quantity", "total_amount")}


def _stock_measures() -> dict[str, Column]:
    return {"logged": F.col("qty_change"), "stock": facts.stock_change()}


def _with_version_measures(sales: DataFrame) -> DataFrame:
    """Add the input columns for `_VERSION_AGGREGATIONS`. Lines without a product get nulls, as the fact excludes them."""
    measures = {"lines": F.lit(1), "revenue": F.col("total_amount")}
    measures |= dict.fromkeys(("first_invoice", "last_invoice"), F.col("invoice_id"))
    return sales.withColumns(
        {
            name: F.when(F.col("product_id").isNotNull(), expr)
            for name, expr in measures.items()
        }
    )
