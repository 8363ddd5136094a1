"""Dashboard KPIs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import cast_decimals_to_double, divide_and_round
from tillhouse.functions.times import partition_date
from tillhouse.operators.relational import cross_join_all, rank_top_n
from tillhouse.plans.star import open_star

_PERIOD_COLUMNS = {"month": ("year", "month"), "day": ("full_date",)}


def revenue_by(sales: DataFrame, *columns: str) -> DataFrame:
    """Sum exact revenue grouped by `columns`. Revenue is null for groups whose amounts are all null."""
    return sales.groupBy(*columns).agg(F.sum("total_amount").alias("revenue"))


def revenue_trend(
    sales: DataFrame, period: str = "month", num_periods: int = 12
) -> DataFrame:
    """Return revenue for the latest `num_periods` months or days with sales, numbered chronologically."""
    if period not in _PERIOD_COLUMNS:
        raise ValueError(
            f"period must be one of {', '.join(_PERIOD_COLUMNS)}, not {period!r}"
        )
    columns = _PERIOD_COLUMNS[period]
    totals = revenue_by(sales.withColumn("full_date", partition_date()), *columns)
    latest = totals.orderBy(*map(F.desc, columns)).limit(num_periods)
    return cast_decimals_to_double(
        latest.select(
            F.row_number().over(Window.orderBy(*columns)).alias("period_no"), "*"
        )
    )


def top_products(product_sales: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top product descriptions by revenue, from `Star.product_sales`."""
    totals = product_sales.groupBy("product_description").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("total_amount").alias("total_revenue"),
    )
    return cast_decimals_to_double(
        rank_top_n(totals, limit, "total_revenue", "product_description")
    )


def top_cities(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top cities by revenue, without normalising city names."""
    return cast_decimals_to_double(
        rank_top_n(revenue_by(sales, "city"), limit, "revenue", "city")
    )


def top_stock(
    product_stock: DataFrame, limit: int = 10, *, signed: bool = False
) -> DataFrame:
    """Return the top product descriptions by stock level, from `Star.product_stock`.

    Quantities are summed as logged by default. If `signed` is true, outbound movements are subtracted.
    """
    current_stock = F.sum("stock" if signed else "logged").alias("current_stock")
    totals = (
        product_stock.groupBy("product_description")
        .agg(current_stock)
        .where(F.col("current_stock") > 0)
    )
    return rank_top_n(totals, limit, "current_stock", "product_description")


def operations_metrics(
    sales: DataFrame, inventory: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return a single row with average delivery days and the turnover ratio (revenue per unit of stock moved)."""
    totals = cross_join_all(
        [
            shipments.select(
                F.sum("delivery_days").alias("days"),
                F.count("delivery_days").alias("deliveries"),
            ),
            sales.select(F.sum("total_amount").alias("revenue")),
            inventory.select(
                F.greatest(F.sum(F.abs("qty_change")), F.lit(1)).alias("moved")
            ),
        ]
    )
    metrics = totals.select(
        divide_and_round(F.col("days"), F.col("deliveries")).alias("avg_delivery_days"),
        divide_and_round(F.col("revenue"), F.col("moved")).alias("turnover_ratio"),
    )
    return cast_decimals_to_double(metrics).fillna(0.0)


def customer_segments(version_sales: DataFrame) -> DataFrame:
    """Count customer versions by segment: New (one order) or Returning (multiple orders)."""
    segment = F.when(F.col("first_invoice") == F.col("last_invoice"), "New").otherwise(
        "Returning"
    )
    buyers = version_sales.where(F.col("first_invoice").isNotNull())
    return buyers.groupBy(segment.alias("segment")).agg(
        F.count("*").alias("customer_count")
    )


def average_customer_value(version_sales: DataFrame) -> DataFrame:
    """Return a single row with the mean revenue per customer version, ignoring null revenue."""
    mean = divide_and_round(F.sum("revenue"), F.count("revenue"))
    return version_sales.select(mean.cast("double").alias("clv")).fillna(0.0)


def kpi_revenue_trend_month(spark: SparkSession, path: str) -> DataFrame:
    """Report revenue for the latest twelve months with sales."""
    return revenue_trend(open_star(spark, path).lines(), "month")


def kpi_revenue_trend_day(spark: SparkSession, path: str) -> DataFrame:
    """Report revenue for the latest twelve days with sales."""
    return revenue_trend(open_star(spark, path).lines(), "day")


def kpi_top_products(spark: SparkSession, path: str, limit: int = 5) -> DataFrame:
    """Report the top product descriptions by revenue, with units sold."""
    return top_products(open_star(spark, path).product_sales(), limit)


def kpi_city_sales(spark: SparkSession, path: str) -> DataFrame:
    """Report the top ten cities by revenue. Online sales are attributed to the destination city."""
    return top_cities(open_star(spark, path).placed_revenue())


def kpi_operations_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Report overall average delivery time and inventory turnover."""
    star = open_star(spark, path)
    return operations_metrics(star.lines(), star.inventory(), star.deliveries())


def kpi_seasonal_demand(spark: SparkSession, path: str) -> DataFrame:
    """Report revenue by month of the year, aggregated across all years."""
    return cast_decimals_to_double(revenue_by(open_star(spark, path).lines(), "month"))


def kpi_sales_channel(spark: SparkSession, path: str) -> DataFrame:
    """Report revenue by sales channel (online and store)."""
    return cast_decimals_to_double(
        revenue_by(open_star(spark, path).lines(), "source_channel")
    )


def kpi_customer_segments(spark: SparkSession, path: str) -> DataFrame:
    """Report new and returning customer counts. A customer who moved is counted once per address."""
    return customer_segments(open_star(spark, path).version_sales())


def kpi_clv(spark: SparkSession, path: str) -> DataFrame:
    """Report the dashboard's customer lifetime value. A customer who moved is counted once per address."""
    return average_customer_value(open_star(spark, path).version_sales())


def kpi_inventory_status(spark: SparkSession, path: str) -> DataFrame:
    """Report the top ten product descriptions by logged stock quantity."""
    return top_stock(open_star(spark, path).product_stock())


def kpi_stock_on_hand(spark: SparkSession, path: str) -> DataFrame:
    """Report the top ten product descriptions by stock on hand, net of outbound movements."""
    return top_stock(open_star(spark, path).product_stock(), signed=True)
