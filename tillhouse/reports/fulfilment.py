"""Fulfilment reports for online orders: shipments, deliveries and cancellations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import first_match
from tillhouse.functions.numbers import cast_decimals_to_double, safe_divide
from tillhouse.model.silver import LINE_KEY
from tillhouse.operators.relational import latest_per_key, semi_join
from tillhouse.operators.timeline import as_of_join
from tillhouse.plans.star import open_star
from tillhouse.sources.feeds import ONLINE, SHIPMENTS
from tillhouse.sources.scratch import keeping_only_result, materialize


def online_orders(online: DataFrame) -> DataFrame:
    """Aggregate online order lines to one row per invoice, excluding cancellation lines."""
    return (
        online.where(~F.col("is_cancelled"))
        .groupBy("invoice_id")
        .agg(
            F.min("order_timestamp").alias("order_timestamp"),
            F.count("*").alias("line_count"),
            F.sum("total_amount").alias("order_value"),
        )
    )


def unshipped_orders(online: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return the online orders that have no shipment record."""
    # Avoid an anti join: it would be pushed below the aggregate, where a very large invoice would skew one task.
    shipment_events = shipments.select("invoice_id", "ship_timestamp")
    orders = online_orders(online).join(shipment_events, "invoice_id", "left")
    return cast_decimals_to_double(
        orders.where(F.isnull("ship_timestamp")).drop("ship_timestamp")
    )


def shipping_status(
    online: DataFrame, shipments: DataFrame, sla_hours: int = 48
) -> DataFrame:
    """Join each online order to its latest shipment and classify whether it shipped within `sla_hours`."""
    orders = online_orders(online).select(
        "invoice_id", F.col("order_timestamp").alias("ordered_at")
    )
    shipment_events = shipments.select(
        "invoice_id", F.col("ship_timestamp").alias("shipped_at"), "city"
    )
    ordered_at = F.col("ordered_at")
    shipped_at = F.col("shipped_at")
    status = first_match(
        {
            "pending": shipped_at.isNull(),
            "before_order": shipped_at < ordered_at,
            "on_time": shipped_at
            <= ordered_at + F.make_dt_interval(hours=F.lit(sla_hours)),
        },
        otherwise="late",
    )
    return orders.join(shipment_events, "invoice_id", "left").withColumn(
        "status", status
    )


def match_cancellations(online: DataFrame) -> DataFrame:
    """Match each cancellation to the latest earlier order line with the same invoice and product, if any."""
    join_keys = ["invoice_id", "product_id"]
    cancelled = online.where("is_cancelled").select("row_no", *LINE_KEY)
    order_lines = online.where(
        ~F.col("is_cancelled") & F.col("product_id").isNotNull()
    ).select("row_no", *LINE_KEY)
    candidates = semi_join(order_lines, cancelled.select(*join_keys).distinct())
    originals = latest_per_key(
        candidates, ["order_timestamp", *join_keys], ["row_no"]
    ).withColumnsRenamed(
        {
            "row_no": "original_row_no",
            "quantity": "original_quantity",
            "order_timestamp": "ordered_at",
        }
    )
    cancellations = cancelled.withColumnRenamed("order_timestamp", "cancelled_at")
    matched = as_of_join(
        cancellations, originals, join_keys, "cancelled_at", "ordered_at"
    )
    return matched.withColumn(
        "days_to_cancel", F.datediff("cancelled_at", "ordered_at")
    )


def delivery_sla_compliance(shipments: DataFrame, sla_days: int = 2) -> DataFrame:
    """Compute the share of shipments delivered within `sla_days`, per country and ship month.

    Shipments with a null or negative delivery duration count towards `shipment_count` but no other metric.
    """
    days = F.when(F.col("delivery_days") >= 0, F.col("delivery_days"))
    measured_count = F.count(days)
    on_time_count = F.count_if(days <= sla_days)
    return shipments.groupBy(F.upper("country").alias("country"), "year", "month").agg(
        F.count("*").alias("shipment_count"),
        measured_count.alias("measured"),
        on_time_count.alias("on_time"),
        safe_divide(on_time_count, measured_count).alias("on_time_share"),
        safe_divide(F.sum(days), measured_count).alias("avg_delivery_days"),
        F.max(days).alias("max_delivery_days"),
    )


def pending_shipments(spark: SparkSession, path: str) -> DataFrame:
    """Report the online invoices that have not shipped yet, with their earliest order timestamp."""
    star = open_star(spark, path)
    return unshipped_orders(star.clean(ONLINE), star.clean(SHIPMENTS))


@keeping_only_result
def cancellation_matching(spark: SparkSession, path: str) -> DataFrame:
    """Report each online cancellation with its original order line."""
    online = open_star(spark, path).clean(ONLINE)
    return match_cancellations(
        materialize(online.select("row_no", *LINE_KEY, "is_cancelled"))
    )


def delivery_promise_by_country(spark: SparkSession, path: str) -> DataFrame:
    """Report compliance with the two-day delivery SLA by country and month."""
    return delivery_sla_compliance(open_star(spark, path).deliveries())
