"""Revenue and profit reports by product, location and time period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import (
    cast_decimals_to_double,
    line_amount,
    safe_divide,
    total,
)
from tillhouse.functions.times import partition_date
from tillhouse.model.dimensions import build_continuous_calendar
from tillhouse.plans.star import open_star
from tillhouse.sources.scratch import keeping_only_result, materialize

_CHANNELS = ["Online", "Store"]


def product_margins(sales: DataFrame) -> DataFrame:
    """Compute revenue, cost, profit and margin per product and channel, excluding lines with unknown cost."""
    totals = (
        sales.dropna(subset=["quantity", "cost_price"])
        .groupBy("product_id", "source_channel")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("revenue"),
            F.sum(line_amount(F.col("quantity"), F.col("cost_price"))).alias("cost"),
        )
    )
    profit = F.col("revenue") - F.col("cost")
    return cast_decimals_to_double(
        totals.withColumns(
            {"profit": profit, "margin": safe_divide(profit, F.col("revenue"))}
        )
    )


def top_cities_by_month(sales: DataFrame, limit: int = 3) -> DataFrame:
    """Return each month's top cities (case-insensitive) by revenue, with their share of total monthly revenue."""
    month_keys = ["year", "month"]
    by_city = sales.groupBy(*month_keys, F.upper("city").alias("city"))
    cities = materialize(by_city.agg(total("total_amount").alias("revenue")))
    ranked = (
        cities.where(~F.col("city").isin("UNKNOWN", ""))
        .withColumn(
            "rank_no",
            F.row_number().over(
                Window.partitionBy(month_keys).orderBy(F.desc("revenue"), "city")
            ),
        )
        .where(F.col("rank_no") <= limit)
        .join(
            cities.groupBy(month_keys).agg(F.sum("revenue").alias("month_revenue")),
            month_keys,
        )
    )
    share = safe_divide(F.col("revenue"), F.col("month_revenue"))
    return cast_decimals_to_double(
        ranked.select(
            *month_keys, "rank_no", "city", "revenue", share.alias("revenue_share")
        )
    )


def channel_calendar(sales: DataFrame) -> DataFrame:
    """Compute daily orders and revenue per channel from the first sale to the last, filling gaps with zero.

    `sales` may contain cleaned lines with no product. These extend the date range but are excluded from the totals.
    """
    has_product = F.col("product_id").isNotNull()
    by_channel = F.map_from_entries(
        F.collect_list(F.struct("source_channel", F.struct("orders", "revenue")))
    )
    daily_totals = (
        sales.groupBy(partition_date().alias("full_date"), "source_channel")
        .agg(
            F.count_distinct(F.when(has_product, F.col("invoice_id"))).alias("orders"),
            F.sum(F.when(has_product, F.col("total_amount"))).alias("revenue"),
        )
        .groupBy("full_date")
        .agg(by_channel.alias("by_channel"))
    )
    channel_totals = F.col("by_channel")[F.col("source_channel")]
    return (
        build_continuous_calendar(daily_totals, "by_channel")
        .withColumn("source_channel", F.explode(F.lit(_CHANNELS)))
        .withColumns(
            {
                name: F.coalesce(channel_totals[name], F.lit(0))
                for name in ("orders", "revenue")
            }
        )
        .select(
            "full_date",
            "weekday_no",
            "is_weekend",
            "source_channel",
            "orders",
            "revenue",
        )
    )


def day_over_day(sales: DataFrame) -> DataFrame:
    """Compute daily revenue per channel and its change from the previous calendar day."""
    prev_revenue = F.lag("revenue").over(
        Window.partitionBy("source_channel").orderBy("full_date")
    )
    change = F.col("revenue") - prev_revenue
    daily = channel_calendar(sales).select(
        "full_date", "source_channel", "orders", "revenue"
    )
    return cast_decimals_to_double(
        daily.withColumns(
            {
                "revenue_change": change,
                "change_ratio": safe_divide(change, prev_revenue),
            }
        )
    )


def weekday_averages(sales: DataFrame) -> DataFrame:
    """Compute average revenue per channel and day of the week. Days without sales count as zero."""
    totals = (
        channel_calendar(sales)
        .groupBy("weekday_no", "source_channel", "is_weekend")
        .agg(F.count("*").alias("day_count"), F.sum("revenue").alias("revenue"))
    )
    return cast_decimals_to_double(
        totals.withColumn(
            "revenue_per_day", safe_divide(F.col("revenue"), F.col("day_count"))
        )
    )


def year_over_year(sales: DataFrame) -> DataFrame:
    """Compare each product's monthly revenue with the prior year, for months with any sales in both years."""
    monthly = materialize(
        sales.groupBy("product_id", "year", "month").agg(
            F.sum("total_amount").alias("revenue")
        )
    )
    prior_year = monthly.withColumn("year", F.col("year") + 1).withColumnRenamed(
        "revenue", "revenue_last_year"
    )
    # One row per calendar month, so the broadcast is small.
    comparable_months = monthly.select("year", "month").intersect(
        prior_year.select("year", "month").distinct()
    )
    comparison = (
        monthly.unionByName(prior_year, allowMissingColumns=True)
        .join(F.broadcast(comparable_months), ["year", "month"])
        .groupBy("product_id", "year", "month")
        .agg(
            total("revenue").alias("revenue"),
            total("revenue_last_year").alias("revenue_last_year"),
        )
    )
    prev_revenue = F.col("revenue_last_year")
    growth = F.when(
        prev_revenue > 0, safe_divide(F.col("revenue") - prev_revenue, prev_revenue)
    )
    return cast_decimals_to_double(comparison.withColumn("growth", growth))


def profit_margin_by_product(spark: SparkSession, path: str) -> DataFrame:
    """Report revenue, cost, profit and margin per product and channel."""
    return product_margins(open_star(spark, path).lines())


@keeping_only_result
def best_city_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Report the top three cities by revenue for each month."""
    return top_cities_by_month(open_star(spark, path).placed_revenue("year", "month"))


def revenue_day_over_day(spark: SparkSession, path: str) -> DataFrame:
    """Report daily revenue per channel over a continuous date range, with the day-over-day change."""
    return day_over_day(open_star(spark, path).sales())


def revenue_by_weekday(spark: SparkSession, path: str) -> DataFrame:
    """Report average daily revenue by day of the week, to compare weekdays with weekends."""
    return weekday_averages(open_star(spark, path).sales())


@keeping_only_result
def revenue_year_over_year(spark: SparkSession, path: str) -> DataFrame:
    """Report year-over-year revenue for each product and comparable month."""
    return year_over_year(open_star(spark, path).lines())
