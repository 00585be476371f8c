-- Ratios pass through their decimal text here and in the other marts, so that 1.005 gives 1.01.
SELECT order_date,
    count(*) AS total_orders,
    sum(amount)::BIGINT AS total_revenue,
    avg(amount) AS avg_amount,
    count(DISTINCT customer_id) AS unique_customers,
    sum(quantity)::BIGINT AS total_quantity,
    round((total_revenue / nullif(unique_customers, 0))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS revenue_per_customer
FROM sales
GROUP BY order_date
