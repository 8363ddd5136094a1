"""Stock-on-hand reports. Windows run over daily totals, so each partition has at most one row per calendar day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.times import partition_date
from tillhouse.model.facts import demanded_units, stock_change
from tillhouse.plans.star import open_star
from tillhouse.sources.scratch import keeping_only_result, materialize

# Stock is tracked per warehouse and product.
STOCK_KEY = ("warehouse_id", "product_id")


def daily_balances(inventory: DataFrame) -> DataFrame:
    """Compute the running stock balance per warehouse and product, for each day with stock movements."""
    return (
        inventory.groupBy(*STOCK_KEY, partition_date().alias("stock_date"))
        .agg(F.count("*").alias("movements"), F.sum(stock_change()).alias("net_change"))
        .withColumn(
            "closing_stock",
            F.sum("net_change").over(
                Window.partitionBy(*STOCK_KEY).orderBy("stock_date")
            ),
        )
    )


def stockout_periods(balances: DataFrame) -> DataFrame:
    """Group consecutive daily balances at or below zero into stockout periods, each with its restock date."""
    date_window = Window.partitionBy(*STOCK_KEY).orderBy("stock_date")
    in_stock = F.col("closing_stock") > 0
    stockout_date = F.min("stock_date")
    restock_date = F.max_by("next_date", "stock_date")
    # Gaps and islands: the running count of in-stock days is constant within a stockout and increases between them.
    return (
        balances.withColumn("spell", F.count_if(in_stock).over(date_window))
        .withColumn("next_date", F.lead("stock_date").over(date_window))
        .where(~in_stock)
        .groupBy(*STOCK_KEY, "spell")
        .agg(
            stockout_date.alias("out_from"),
            restock_date.alias("back_on"),
            F.datediff(restock_date, stockout_date).alias("days_out"),
            F.min("closing_stock").alias("lowest_stock"),
        )
        .drop("spell")
    )


def stock_cover(
    product_stock: DataFrame, sales: DataFrame, days: int = 90
) -> DataFrame:
    """Compute turnover and days of cover per in-stock product, from demand in the `days` days up to the last sale."""
    daily_demand = materialize(
        sales.groupBy("product_id", partition_date().alias("order_date")).agg(
            F.sum(demanded_units()).alias("units")
        )
    )
    recent_demand = (
        daily_demand.where(
            F.col("order_date")
            > daily_demand.select(F.date_sub(F.max("order_date"), days)).scalar()
        )
        .groupBy("product_id")
        .agg(F.sum("units").alias("units_sold"))
    )
    stock, sold = F.col("stock"), F.col("units_sold")
    metrics = {
        "turnover": safe_divide(sold, stock),
        "days_of_cover": safe_divide(stock * days, sold),
        "is_overstocked": stock > sold,
    }
    stocked = product_stock.where(stock > 0).select(
        "product_id", "product_description", "stock"
    )
    return (
        stocked.join(recent_demand, "product_id", "left")
        .fillna(0, ["units_sold"])
        .withColumns(metrics)
    )


def stock_balance_daily(spark: SparkSession, path: str) -> DataFrame:
    """Report the running stock balance per warehouse and product, net of outbound movements."""
    return daily_balances(open_star(spark, path).inventory())


def stockout_spells(spark: SparkSession, path: str) -> DataFrame:
    """Report all stockout periods per warehouse and product."""
    return stockout_periods(stock_balance_daily(spark, path))


@keeping_only_result
def slow_moving_stock(spark: SparkSession, path: str) -> DataFrame:
    """Compare stock on hand with the last 90 days of sales to identify overstocked products."""
    star = open_star(spark, path)
    return stock_cover(star.product_stock(), star.lines())
