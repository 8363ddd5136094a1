WITH raw AS (
    SELECT *, row_number() OVER (PARTITION BY feed, row_no) > 1 AS is_copy
    FROM (SELECT 'online' AS feed, * FROM ${online_candidates} UNION ALL SELECT 'pos', * FROM ${pos_candidates})
), terms AS (
    SELECT year, month, source_channel, total_amount, 'raw' AS layer,
           CASE WHEN is_copy THEN 'copy' WHEN reason = 'superseded' THEN reason WHEN reason <> '' THEN 'invalid' END AS fate
    FROM raw
    LEFT JOIN ${dq_rejected_rows} USING (feed, row_no)
    UNION ALL
    SELECT year, month, source_channel, total_amount, 'clean', if(product_id IS NULL, 'no_product', NULL)
    FROM ${clean_sales}
    UNION ALL
    SELECT year, month, source_channel, total_amount, 'fact', NULL FROM ${product_lines}
)
SELECT year, month, source_channel,
       coalesce(sum(total_amount) FILTER (layer = 'raw'), 0)::DOUBLE AS raw_amount,
       coalesce(sum(total_amount) FILTER (fate = 'copy'), 0)::DOUBLE AS copy_amount,
       coalesce(sum(total_amount) FILTER (fate = 'invalid'), 0)::DOUBLE AS invalid_amount,
       coalesce(sum(total_amount) FILTER (fate = 'superseded'), 0)::DOUBLE AS superseded_amount,
       coalesce(sum(total_amount) FILTER (layer = 'clean'), 0)::DOUBLE AS clean_amount,
       coalesce(sum(total_amount) FILTER (fate = 'no_product'), 0)::DOUBLE AS no_product_amount,
       coalesce(sum(total_amount) FILTER (layer = 'fact'), 0)::DOUBLE AS fact_amount
FROM terms
GROUP BY ALL
