SELECT DISTINCT payment_method FROM checked_orders WHERE is_admitted
