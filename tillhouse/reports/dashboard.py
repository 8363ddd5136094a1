"""Dashboard panels precomputed into a single table, so the front end only has to read a few dozen rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN
from tillhouse.functions.numbers import cast_decimals_to_double
from tillhouse.functions.times import DATE_PARTITION_COLUMNS, month_label
from tillhouse.operators.relational import cross_join_all, union_all
from tillhouse.plans.backfill import load_star
from tillhouse.plans.lake import DASHBOARD, KPI_SUMMARY, Lake
from tillhouse.plans.star import StoredStar
from tillhouse.reports import kpis
from tillhouse.reports.baskets import top_product_pairs
from tillhouse.sources.archive import Archive
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import Snapshot

# Each distinct count deduplicates the fact columns it needs before joining to a dimension.
_DAILY_TRADING_SQL = """
WITH orders AS (
    SELECT date_key, source_channel, count(*) AS line_count, count(DISTINCT invoice_id) AS orders,
           CAST(sum(total_amount) AS DOUBLE) AS revenue
    FROM gold_fact_sales
    GROUP BY ALL
), descriptions AS (
    SELECT date_key, source_channel, count(DISTINCT product_description) AS descriptions
    FROM (SELECT DISTINCT date_key, source_channel, product_id FROM gold_fact_sales)
    JOIN gold_dim_product USING (product_id)
    GROUP BY ALL
), countries AS (
    SELECT date_key, source_channel, count(DISTINCT country) AS countries
    FROM (SELECT DISTINCT date_key, source_channel, customer_id, customer_valid_from AS valid_from FROM gold_fact_sales)
    JOIN gold_dim_customer USING (customer_id, valid_from)
    GROUP BY ALL
)
SELECT full_date, is_weekend, source_channel, line_count, orders, descriptions, countries, revenue
FROM orders
JOIN descriptions USING (date_key, source_channel)
JOIN countries USING (date_key, source_channel)
JOIN gold_dim_date USING (date_key)
"""


def daily_trading(spark: SparkSession) -> DataFrame:
    """Return daily sales totals and distinct counts per channel. Requires the views from `Lake.register_views`."""
    return spark.sql(_DAILY_TRADING_SQL)


def star_overview(star: StoredStar) -> DataFrame:
    """Return one monitoring row with headline KPIs, fact row counts and the number of lines with an unknown city."""
    sales = star.lines()
    inventory = star.inventory()
    shipments = star.deliveries()
    metric_dfs = [
        star.summary(),
        kpis.operations_metrics(sales, inventory, shipments),
        sales.select(F.count("*").alias("sales_rows")),
        inventory.select(F.count("*").alias("inventory_rows")),
        shipments.select(F.count("*").alias("shipment_rows")),
        sales.select(F.count_if(F.col("city") == UNKNOWN).alias("unplaced_rows")),
    ]
    return cast_decimals_to_double(cross_join_all(metric_dfs))


def build_panels(star: StoredStar) -> DataFrame:
    """Return one row per dashboard metric, with its `panel`, one or two labels, and its value in `figure`."""
    # Materialize the aggregates so that five panels share one scan of the sales fact and two share another.
    grouped_sales = star.lines().groupBy(
        *DATE_PARTITION_COLUMNS, "source_channel", "city"
    )
    revenue = materialize(
        grouped_sales.agg(F.sum("total_amount").alias("total_amount"))
    )
    version_sales = materialize(
        star.version_sales().select("revenue", "first_invoice", "last_invoice")
    )
    pairs = top_product_pairs(star.lines(), star.products())
    panels = {
        KPI_SUMMARY: _columns_to_metrics(star.summary()),
        "kpi_operations_metrics": _columns_to_metrics(
            kpis.operations_metrics(revenue, star.inventory(), star.deliveries())
        ),
        "kpi_clv": _columns_to_metrics(kpis.average_customer_value(version_sales)),
        "kpi_revenue_trend_month": _rows_to_metrics(
            kpis.revenue_trend(revenue), "revenue", month_label()
        ),
        "kpi_top_products": _rows_to_metrics(
            kpis.top_products(star.product_sales()),
            "total_revenue",
            "product_description",
        ),
        "kpi_city_sales": _rows_to_metrics(kpis.top_cities(revenue), "revenue", "city"),
        "kpi_seasonal_demand": _rows_to_metrics(
            kpis.revenue_by(revenue, "month"), "revenue", "month"
        ),
        "kpi_customer_segments": _rows_to_metrics(
            kpis.customer_segments(version_sales), "customer_count", "segment"
        ),
        "kpi_sales_channel": _rows_to_metrics(
            kpis.revenue_by(revenue, "source_channel"), "revenue", "source_channel"
        ),
        "kpi_inventory_status": _rows_to_metrics(
            kpis.top_stock(star.product_stock()), "current_stock", "product_description"
        ),
        "kpi_market_basket": _rows_to_metrics(pairs, "frequency", "item_a", "item_b"),
    }
    return union_all(
        df.select(F.lit(panel).alias("panel"), "*") for panel, df in panels.items()
    )


@scratch_scope()
def refresh_dashboard(lake: Lake) -> Snapshot:
    """Overwrite the dashboard table from the latest star schema release, unless it is already up to date."""
    star = StoredStar(lake)
    snapshot = lake.table(DASHBOARD).latest()
    if snapshot.progress.get("star") == star.versions:
        return snapshot
    return snapshot.table.overwrite(
        build_panels(star), progress={"star": star.versions}
    )


def dashboard_refresh(
    spark: SparkSession, archive_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the star schema from the archive, then write and return all dashboard panels."""
    lake = Lake(spark, lake_dir, indexed=bool(lake_dir))
    load_star(lake, Archive(spark, archive_dir))
    return refresh_dashboard(lake).read()


def _rows_to_metrics(
    report: DataFrame, value_col: str, label: Column | str, label_b: str | None = None
) -> DataFrame:
    column_types = {"label": "string", "label_b": "string", "figure": "double"}
    metrics = report.select(label, label_b or F.lit(None), value_col).toDF(
        *column_types
    )
    return metrics.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in column_types.items()}
    )


def _columns_to_metrics(report: DataFrame) -> DataFrame:
    return _rows_to_metrics(
        cast_decimals_to_double(report).unpivot([], None, "name", "value"),
        "value",
        "name",
    )
