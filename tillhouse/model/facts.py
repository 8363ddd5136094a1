"""The sales, inventory and shipment fact tables, and the headline summary.

Surrogate keys are derived from natural keys, so each fact computes its `product_key` directly and avoids a
shuffle join with the product dimension, which by construction contains every product in the silver tables.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import (
    UNKNOWN,
    UNKNOWN_CUSTOMER_KEY,
    fingerprint,
    surrogate_key,
)
from tillhouse.functions.times import (
    MIN_DATE,
    DATE_PARTITION_COLUMNS,
    date_key,
    midnight,
)
from tillhouse.model.dimensions import CUSTOMER_VERSION_KEY
from tillhouse.model.silver import LINE_KEY
from tillhouse.operators.day_plan import TASK_COLUMN, is_large_row_count, plan_days
from tillhouse.operators.relational import lookup_join, union_all
from tillhouse.operators.timeline import interval_join

SALES_FACT_KEY = (
    "order_timestamp",
    "source_channel",
    "invoice_id",
    "product_id",
    "quantity",
)
# Reports identify customer versions by this natural key, which, unlike a hash, cannot collide.
CUSTOMER_VERSION_COLUMNS = ("customer_id", "customer_valid_from")
# All lines of a purchase share the same shipment and customer version.
_PURCHASE_KEY = ("order_timestamp", "invoice_id", "customer_id")
# Remaining line-level columns required by the sales fact.
_LINE_COLUMNS = (
    "product_id",
    "quantity",
    "unit_price",
    "cost_price",
    "total_amount",
    "source_channel",
    "is_cancelled",
    "city",
)


def demanded_units() -> Column:
    """Return the demand quantity of a sales line, which is zero for cancellations and returns."""
    return F.when(
        ~F.col("is_cancelled") & (F.col("quantity") > 0), F.col("quantity")
    ).otherwise(0)


def stock_change() -> Column:
    """Return the signed stock change of a movement. The warehouse logs outward movements as positive numbers."""
    logged_qty = F.coalesce("qty_change", F.lit(0))
    return F.when(F.col("movement_type") == "OUTWARD", -logged_qty).otherwise(
        logged_qty
    )


def product_lines(sales: DataFrame) -> DataFrame:
    """Filter silver sales to the lines included in the sales fact: those with a product ID, even if cancelled."""
    return sales.where(F.col("product_id").isNotNull())


def fill_city_from_shipments(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Fill null or unknown cities with the invoice's shipping destination."""
    return _with_resolved_city(_with_destination(lines, shipments))


def _with_destination(rows: DataFrame, shipments: DataFrame) -> DataFrame:
    return lookup_join(
        rows,
        shipments.select("invoice_id", F.col("city").alias("shipped_to")),
        ["invoice_id"],
    )


def _with_resolved_city(lines: DataFrame) -> DataFrame:
    city = F.coalesce(
        F.when(F.col("city") != UNKNOWN, F.col("city")), "shipped_to", F.lit(UNKNOWN)
    )
    return lines.withColumn("city", city).drop("shipped_to")


def with_customer_version(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer_key` and `customer_valid_from` using a point-in-time join on the order timestamp.

    The unknown member is valid at all times.
    """
    history = customers.select(*CUSTOMER_VERSION_KEY, "valid_to", "customer_key")
    is_unknown = F.col("customer_id") == UNKNOWN
    version_columns = {
        "customer_key": F.when(is_unknown, UNKNOWN_CUSTOMER_KEY).otherwise(
            F.col("customer_key")
        ),
        "customer_valid_from": F.when(is_unknown, midnight(MIN_DATE)).otherwise(
            F.col("valid_from")
        ),
    }
    joined_df = interval_join(lines, history, "customer_id", "order_timestamp")
    return joined_df.withColumns(version_columns).drop("valid_from", "valid_to")


def with_product_and_date_keys(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "product_key": surrogate_key("product_id"),
            "date_key": date_key("order_timestamp"),
        }
    )


def sales_fact(
    sales: DataFrame, shipments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build one row per online or store sales line, enriched with its product key, date key, city and customer version."""
    return _select_sales_fact_columns(
        fill_city_from_shipments(
            with_customer_version(product_lines(sales), customers), shipments
        )
    )


def build_sales_fact_by_day(
    sales: DataFrame, shipments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the `sales_fact` from persisted `sales`, repartitioned for writing to a date-partitioned table.

    Only distinct purchases are joined to customers, and only those without a city are joined to shipments. Lines
    are shuffled once, to the task that writes their date partition, and their wide keys are added after the shuffle.
    """
    lines = product_lines(sales)
    plan = plan_days(lines, "order_timestamp", _PURCHASE_KEY)
    if not plan:
        return sales_fact(sales, shipments, customers)
    has_city = (F.col("city") != UNKNOWN).eqNullSafe(True)
    known_city_df, missing_city_df = (
        lines.where(condition).select(*_PURCHASE_KEY).distinct()
        for condition in (has_city, ~has_city)
    )
    purchases = with_customer_version(
        union_all([_with_destination(missing_city_df, shipments), known_city_df]),
        customers,
    )
    # A join would reshuffle both sides on all join keys. Instead, sort each purchase before its lines and forward-fill.
    purchase_window = (
        Window.partitionBy(*_PURCHASE_KEY, TASK_COLUMN)
        .orderBy("_is_line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Ignore nulls: a purchase where only some lines have a city appears twice, once without its destination.
    filled_columns = {
        name: F.first(name, ignorenulls=True).over(purchase_window)
        for name in purchases.drop(*_PURCHASE_KEY).columns
    }
    lines = lines.select(
        *_PURCHASE_KEY,
        *_LINE_COLUMNS,
        *DATE_PARTITION_COLUMNS,
        F.lit(True).alias("_is_line"),
    )
    partitioned_df = plan.deal(union_all([lines, purchases]))
    return _select_sales_fact_columns(
        _with_resolved_city(
            partitioned_df.withColumns(filled_columns).where("_is_line")
        ),
        TASK_COLUMN,
    )


def _select_sales_fact_columns(enriched_lines: DataFrame, *carry: str) -> DataFrame:
    return with_product_and_date_keys(enriched_lines).select(
        fingerprint(*LINE_KEY).alias("sales_key"),
        "invoice_id",
        "customer_key",
        *CUSTOMER_VERSION_COLUMNS,
        "product_key",
        "product_id",
        "date_key",
        "order_timestamp",
        "quantity",
        "unit_price",
        "cost_price",
        "total_amount",
        "source_channel",
        "is_cancelled",
        "city",
        *DATE_PARTITION_COLUMNS,
        *carry,
    )


def build_inventory_fact(movements: DataFrame) -> DataFrame:
    """Build one row per stock movement. Quantities keep the sign they were logged with."""
    return movements.select(
        "log_id",
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        date_key("log_timestamp").alias("date_key"),
        "movement_type",
        "qty_change",
        "warehouse_id",
        "supplier",
        "weight_kg",
        *DATE_PARTITION_COLUMNS,
    )


def with_delivery_days(shipments: DataFrame) -> DataFrame:
    """Add the number of calendar days from shipping to delivery: 23:00 to 01:00 counts as one day."""
    return shipments.withColumn(
        "delivery_days", F.datediff("delivery_timestamp", "ship_timestamp")
    )


def shipment_fact(shipments: DataFrame, sales: DataFrame) -> DataFrame:
    """Build one row per shipped invoice, looking up its customer in the sales fact `sales`.

    An invoice with several customers uses the maximum key, so any known customer outranks the unknown member.
    """
    buyers = sales.groupBy("invoice_id").agg(
        F.max(F.struct("customer_key", *CUSTOMER_VERSION_COLUMNS)).alias("buyer")
    )
    return (
        with_delivery_days(shipments)
        .join(buyers, "invoice_id", "left")
        .select(
            "invoice_id",
            F.coalesce("buyer.customer_key", F.lit(UNKNOWN_CUSTOMER_KEY)).alias(
                "customer_key"
            ),
            F.coalesce("buyer.customer_id", F.lit(UNKNOWN)).alias("customer_id"),
            F.coalesce("buyer.customer_valid_from", midnight(MIN_DATE)).alias(
                "customer_valid_from"
            ),
            F.col("buyer").isNotNull().alias("has_sale"),
            date_key("delivery_timestamp").alias("date_key"),
            "ship_timestamp",
            "delivery_timestamp",
            "delivery_days",
            "city",
            "country",
            *DATE_PARTITION_COLUMNS,
        )
    )


def shipment_fact_by_day(shipments: DataFrame, sales: DataFrame) -> DataFrame:
    """Build the `shipment_fact` from persisted `shipments`, repartitioning large inputs for a date-partitioned write."""
    fact_df = shipment_fact(shipments, sales)
    plan = plan_days(shipments, "ship_timestamp", ["invoice_id"])
    return plan.deal(fact_df) if plan and is_large_row_count(plan.size) else fact_df


def headline_summary(sales: DataFrame) -> DataFrame:
    """Summarize the sales fact in one row: total revenue, distinct orders and distinct customer versions."""
    # Each metric scans only its own columns, so a distinct count shuffles only its keys, and only once.
    metrics = union_all(
        [
            sales.select(F.sum("total_amount").alias("total_revenue")),
            sales.select(F.count_distinct("invoice_id").alias("total_orders")),
            sales.select(
                F.count_distinct(*CUSTOMER_VERSION_COLUMNS).alias("total_customers")
            ),
        ]
    )
    return metrics.select(*(F.sum(name).alias(name) for name in metrics.columns))
