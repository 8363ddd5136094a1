SELECT upper(country) AS country, upper(city) AS city, count(*) AS customers,
       count(*) FILTER (orders > 1) AS returning_customers,
       count(*) FILTER (orders > 1) / count(*) AS returning_share,
       coalesce(sum(revenue) FILTER (orders > 1), 0)::DOUBLE AS returning_revenue
FROM ${customer_profiles}
GROUP BY 1, 2
