SELECT * REPLACE (
    unit_price::VARCHAR::DOUBLE AS unit_price,
    cost_price::VARCHAR::DOUBLE AS cost_price,
    total_amount::VARCHAR::DOUBLE AS total_amount)
FROM ${sales_fact}
