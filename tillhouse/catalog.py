"""Registry of read-only reports, keyed by name. Each report is a function that takes (spark, path)."""

from tillhouse.plans import branch_lines, legacy, progress
from tillhouse.quality import feeds, numbers, star
from tillhouse.reports import (
    baskets,
    clusters,
    customers,
    estimates,
    forecasts,
    fulfilment,
    inventory,
    kpis,
    revenue,
)

# These reports can run against either a lake or a feed archive.
EXACT_REPORTS = (
    kpis.kpi_revenue_trend_month,
    kpis.kpi_revenue_trend_day,
    kpis.kpi_top_products,
    kpis.kpi_city_sales,
    kpis.kpi_operations_metrics,
    kpis.kpi_seasonal_demand,
    kpis.kpi_sales_channel,
    kpis.kpi_customer_segments,
    kpis.kpi_clv,
    kpis.kpi_inventory_status,
    kpis.kpi_stock_on_hand,
    baskets.kpi_market_basket,
    baskets.basket_association_rules,
    baskets.frequent_itemsets,
    baskets.product_affinity_groups,
    baskets.invoice_sample,
    revenue.profit_margin_by_product,
    revenue.best_city_by_month,
    revenue.revenue_day_over_day,
    revenue.revenue_by_weekday,
    revenue.revenue_year_over_year,
    customers.customer_lifetime_value,
    customers.returning_customers_by_home,
    customers.revenue_by_country_then_and_now,
    customers.customer_cohort_retention,
    fulfilment.pending_shipments,
    fulfilment.cancellation_matching,
    fulfilment.delivery_promise_by_country,
    inventory.stock_balance_daily,
    inventory.stockout_spells,
    inventory.slow_moving_stock,
    star.dq_unknown_rate,
    star.dq_catalogue_coverage,
    star.dq_scd_versions,
)
ESTIMATE_REPORTS = (
    estimates.approx_orders_and_customers,
    estimates.approx_order_value_quantiles,
    forecasts.demand_forecast,
    forecasts.projected_customer_value,
    clusters.customer_clusters,
)

# These reports read raw source rows, so they require a feed archive.
ARCHIVE_REPORTS = (
    feeds.dq_conformance_report,
    feeds.dq_fault_rates,
    feeds.dq_arrival_delays,
    numbers.dq_strict_cast_violations,
    star.dq_orphan_keys,
    star.dq_scd_integrity,
    branch_lines.csv_file_audit,
    branch_lines.csv_infer_types,
    progress.changed_sources,
    progress.late_data_policy,
    legacy.high_water_mark,
    legacy.scd_op_types,
    legacy.scd_merge_source,
)

REPORTS = {
    report.__name__: report
    for report in (*EXACT_REPORTS, *ESTIMATE_REPORTS, *ARCHIVE_REPORTS)
}
