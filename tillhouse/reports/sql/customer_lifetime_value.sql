SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM ${customer_profiles}
