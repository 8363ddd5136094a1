"""Data marts maintained incrementally from changes to the silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import cast_decimals_to_double
from tillhouse.functions.times import DATE_PARTITION_COLUMNS, date_parts, partition_date
from tillhouse.model.facts import product_lines, stock_change
from tillhouse.model.silver import union_sales_channels
from tillhouse.operators.aggregates import refresh_aggregate
from tillhouse.operators.key_index import find_days_with_keys
from tillhouse.operators.merge import reconcile
from tillhouse.operators.relational import semi_join, split_by_key_bitmap
from tillhouse.plans.lake import (
    CLEAN_TABLES,
    DAILY_REVENUE,
    ORDER_STATUS,
    STOCK_LEVELS,
    Lake,
)
from tillhouse.plans.steps import Step
from tillhouse.reports.fulfilment import shipping_status
from tillhouse.reports.inventory import STOCK_KEY
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Changes, Snapshot, Table

_ONLINE, _POS, _WAREHOUSE, _SHIPMENTS = CLEAN_TABLES


def _with_unit_weight(rows: DataFrame) -> DataFrame:
    return rows.withColumn("weight", F.lit(1))


def _revenue_deltas(sales: DataFrame) -> DataFrame:
    """Return each line item's contribution to the daily totals. A negative `weight` retracts the line item."""
    weight = F.col("weight")
    return product_lines(sales).select(
        partition_date().alias("full_date"),
        "source_channel",
        weight.alias("line_count"),
        F.when(F.col("quantity").isNotNull(), weight).alias("counted_lines"),
        (weight * F.col("quantity")).alias("units"),
        (weight * F.col("total_amount")).alias("revenue"),
    )


def _sum_revenue(terms: DataFrame) -> DataFrame:
    # `counted_lines` distinguishes a total whose values were all retracted (null) from one that sums to zero.
    has_values = F.sum("counted_lines") > 0
    totals = terms.groupBy("full_date", "source_channel").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("counted_lines").alias("counted_lines"),
        F.when(has_values, F.sum("units")).alias("units"),
        F.when(has_values, F.sum("revenue")).cast("decimal(38, 2)").alias("revenue"),
    )
    return totals.where(F.col("line_count") > 0)


def _build_revenue(online: DataFrame, pos: DataFrame) -> DataFrame:
    return _sum_revenue(
        _revenue_deltas(_with_unit_weight(union_sales_channels(online, pos)))
    )


def _update_revenue(
    table: Table, progress: dict, online: Changes, pos: Changes
) -> Snapshot:
    """Add new line items to the existing totals and retract the ones they replace."""
    deltas = _revenue_deltas(
        union_sales_channels(online.signed_rows(), pos.signed_rows())
    )
    return table.overwrite(_sum_revenue(table.read().union(deltas)), progress=progress)


def _stock_deltas(movements: DataFrame) -> DataFrame:
    """Return each movement's contribution to its stock level. A negative `weight` retracts the movement."""
    weight = F.col("weight")
    return movements.select(
        *STOCK_KEY,
        weight.alias("movements"),
        (weight * stock_change()).alias("stock"),
        F.col("log_timestamp").alias("last_movement"),
    )


def _sum_stock(terms: DataFrame) -> DataFrame:
    return terms.groupBy(*STOCK_KEY).agg(
        F.sum("movements").alias("movements"),
        F.sum("stock").alias("stock"),
        F.max("last_movement").alias("last_movement"),
    )


def _build_stock(warehouse: DataFrame) -> DataFrame:
    return _sum_stock(_stock_deltas(_with_unit_weight(warehouse)))


def _update_stock(table: Table, progress: dict, warehouse: Changes) -> Snapshot:
    """Apply new movements to the stock levels and retract superseded ones."""
    deltas = materialize(
        _stock_deltas(
            warehouse.delta(*STOCK_KEY, "log_timestamp", "movement_type", "qty_change")
        )
    )
    return refresh_aggregate(
        table,
        STOCK_KEY,
        combine=_sum_stock,
        increments=deltas,
        withdrawn=deltas.where(F.col("movements") < 0).select(
            *STOCK_KEY, "last_movement"
        ),
        whole_input=lambda: _stock_deltas(_with_unit_weight(warehouse.current.read())),
        progress=progress,
    )


def _build_status(online: DataFrame, shipments: DataFrame) -> DataFrame:
    # Orders ship within days, so a batch rewrites only the most recent order date partitions.
    return shipping_status(online, shipments).withColumns(date_parts("ordered_at"))


def _update_status(
    table: Table, progress: dict, online: Changes, shipments: Changes
) -> Snapshot:
    """Recompute the status of each invoice whose order or shipment rows changed."""
    order_delta = online.delta("invoice_id", "order_timestamp", "is_cancelled")
    shipment_delta = shipments.delta("invoice_id", "ship_timestamp", "city")
    invoices = materialize(
        order_delta.select("invoice_id")
        .union(shipment_delta.select("invoice_id"))
        .distinct()
    )
    days = find_days_with_keys(online.current, invoices) | online.days
    shipment_rows = shipments.current.read(
        find_days_with_keys(shipments.current, invoices)
    )
    # Apply the exact semi-join last, so that line items are aggregated to orders before any shuffle.
    lines, shipment_rows = (
        split_by_key_bitmap(df, invoices)[0]
        for df in (online.current.read(days), shipment_rows)
    )
    updated_status = semi_join(_build_status(lines, shipment_rows), invoices)
    return reconcile(
        table,
        updated_status,
        ["invoice_id"],
        within=invoices,
        days=days,
        progress=progress,
    )


REVENUE_MART = Step(DAILY_REVENUE, (_ONLINE, _POS), _build_revenue, _update_revenue)
STOCK_MART = Step(STOCK_LEVELS, (_WAREHOUSE,), _build_stock, _update_stock)
ORDER_MART = Step(ORDER_STATUS, (_ONLINE, _SHIPMENTS), _build_status, _update_status)
MARTS = (REVENUE_MART, STOCK_MART, ORDER_MART)


def read_daily_revenue(lake: Lake) -> DataFrame:
    """Read line count, units and revenue per day and channel, with duplicates removed and corrections applied."""
    return cast_decimals_to_double(
        lake.table(DAILY_REVENUE).read().drop("counted_lines")
    )


def get_stock_levels(lake: Lake) -> DataFrame:
    """Read the stock level per warehouse and product. Reissued movements are counted once."""
    return lake.table(STOCK_LEVELS).read()


def get_order_status(lake: Lake) -> DataFrame:
    """Read the shipping status of each online order, regardless of whether the order or shipment arrived first."""
    return lake.table(ORDER_STATUS).read().drop(*DATE_PARTITION_COLUMNS)
