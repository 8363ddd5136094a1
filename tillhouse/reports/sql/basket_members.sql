SELECT DISTINCT invoice_id, product_id FROM ${product_lines}
