SELECT * EXCLUDE (customer_valid_from) FROM ${shipment_fact}
