SELECT order_id,
    count(*) AS row_count,
    count(DISTINCT [customer_id]) AS customer_count,
    count(DISTINCT order_date) AS date_count,
    sum(amount)::BIGINT AS total_amount,
    if(customer_count = 1 AND date_count = 1, 'resent', 'conflict') AS cause
FROM silver_orders
GROUP BY order_id
HAVING count(*) > 1
