SELECT *,
       (SELECT count(*) FROM ${product_lines}) AS sales_rows,
       (SELECT count(*) FROM ${silver_warehouse}) AS inventory_rows,
       (SELECT count(*) FROM ${silver_shipments}) AS shipment_rows,
       (SELECT count(*) FROM ${placed_lines} WHERE city = 'Unknown') AS unplaced_rows
FROM ${gold_kpi_summary}
POSITIONAL JOIN ${kpi_operations_metrics}
