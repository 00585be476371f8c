-- The load time differs from run to run and is left out.
SELECT clean.*, 'ecommerce_orders' AS data_source
FROM checked_orders
WHERE is_admitted AND copy_no = 1
