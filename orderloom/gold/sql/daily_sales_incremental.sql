WITH touched AS (
    SELECT order_date FROM order_history WHERE order_id IN (SELECT order_id FROM winning_messages)
    UNION
    SELECT ordered_on FROM winning_messages WHERE change_type <> 'delete'
)
SELECT order_date,
    count(*) AS total_orders,
    sum(amount)::BIGINT AS total_revenue,
    avg(amount) AS avg_amount,
    count(DISTINCT customer_id) AS unique_customers,
    sum(quantity)::BIGINT AS total_quantity,
    round((total_revenue / nullif(unique_customers, 0))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS revenue_per_customer,
    order_date IN (FROM touched) AS was_refreshed
FROM silver_upsert
WHERE status = 'Delivered' AND NOT is_refund
GROUP BY order_date
