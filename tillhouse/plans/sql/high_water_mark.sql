SELECT coalesce(max(valid_from), TIMESTAMP '1900-01-01') AS high_water_mark FROM legacy_customers
