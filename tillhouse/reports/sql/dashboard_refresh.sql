SELECT 'kpi_market_basket' AS panel, item_a AS label, item_b AS label_b, frequency::DOUBLE AS figure
FROM ${kpi_market_basket}
UNION ALL SELECT 'gold_kpi_summary', unnest(['total_revenue', 'total_orders', 'total_customers']), NULL,
                 unnest([total_revenue, total_orders, total_customers]) FROM ${gold_kpi_summary}
UNION ALL SELECT 'kpi_operations_metrics', unnest(['avg_delivery_days', 'turnover_ratio']), NULL,
                 unnest([avg_delivery_days, turnover_ratio]) FROM ${kpi_operations_metrics}
UNION ALL SELECT 'kpi_clv', 'clv', NULL, clv FROM ${kpi_clv}
UNION ALL SELECT 'kpi_revenue_trend_month', printf('%04d-%02d', year, month), NULL, revenue
          FROM ${kpi_revenue_trend_month}
UNION ALL SELECT 'kpi_top_products', product_description, NULL, total_revenue FROM ${kpi_top_products}
UNION ALL SELECT 'kpi_city_sales', city, NULL, revenue FROM ${kpi_city_sales}
UNION ALL SELECT 'kpi_seasonal_demand', month::VARCHAR, NULL, revenue FROM ${kpi_seasonal_demand}
UNION ALL SELECT 'kpi_customer_segments', segment, NULL, customer_count FROM ${kpi_customer_segments}
UNION ALL SELECT 'kpi_sales_channel', source_channel, NULL, revenue FROM ${kpi_sales_channel}
UNION ALL SELECT 'kpi_inventory_status', product_description, NULL, current_stock FROM ${kpi_inventory_status}
