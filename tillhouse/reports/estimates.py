"""Sketch-based approximate metrics, for when an exact result is not worth shuffling every ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN
from tillhouse.functions.times import month_label
from tillhouse.plans.star import open_star

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct orders and known customers per month and channel, with totals labelled 'all'.

    Sketches are built once at the finest grain, then merged to compute the totals.
    """
    known_customer_id = F.when(F.col("customer_id") != UNKNOWN, F.col("customer_id"))
    sketches = sales.groupBy("year", "month", "source_channel").agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("invoice_id", _SKETCH_BITS).alias("orders"),
        F.hll_sketch_agg(known_customer_id, _SKETCH_BITS).alias("customers"),
    )
    return (
        sketches.withColumn("period", month_label())
        .cube("period", "source_channel")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
        .fillna("all", ["period", "source_channel"])
    )


def estimate_order_value_percentiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month and channel.

    Cancelled lines are excluded, and an order is attributed to the month of its first line.
    """
    orders = (
        sales.where(~F.col("is_cancelled") & F.col("total_amount").isNotNull())
        .groupBy("source_channel", "invoice_id")
        .agg(
            F.sum("total_amount").cast("double").alias("value"),
            F.min("order_timestamp").alias("placed"),
        )
    )
    percentiles = F.percentile_approx(
        "value", list(_PERCENTILES.values()), _RANK_ACCURACY
    )
    return orders.groupBy(
        F.year("placed").alias("year"),
        F.month("placed").alias("month"),
        "source_channel",
    ).agg(
        F.count("*").alias("orders"),
        *(percentiles[index].alias(name) for index, name in enumerate(_PERCENTILES))
    )


def approx_orders_and_customers(spark: SparkSession, path: str) -> DataFrame:
    """Report approximate distinct order and customer counts per month and channel, including totals."""
    return estimate_distinct_counts(open_star(spark, path).lines())


def approx_order_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Report the approximate median and upper percentiles of order value per month and channel."""
    return estimate_order_value_percentiles(open_star(spark, path).lines())
