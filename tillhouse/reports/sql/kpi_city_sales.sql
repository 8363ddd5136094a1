SELECT (row_number() OVER (ORDER BY sum(total_amount) DESC NULLS LAST, city))::INT AS rank_no,
       city, sum(total_amount)::DOUBLE AS revenue
FROM ${placed_lines}
GROUP BY city
QUALIFY rank_no <= 10
