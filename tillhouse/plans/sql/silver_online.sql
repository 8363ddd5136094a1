SELECT * REPLACE (
    unit_price::VARCHAR::DOUBLE AS unit_price,
    total_amount::VARCHAR::DOUBLE AS total_amount,
    cost_price::VARCHAR::DOUBLE AS cost_price)
FROM ${clean_online}
