SELECT source_channel, sum(total_amount)::DOUBLE AS revenue FROM ${product_lines} GROUP BY ALL
