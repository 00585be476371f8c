SELECT city,
    count(*) AS total_orders,
    sum(amount)::BIGINT AS total_revenue,
    avg(amount) AS average_order_value,
    count(DISTINCT customer_id) AS unique_customer,
    count(DISTINCT product_name) AS product_sold,
    round((total_revenue / nullif(unique_customer, 0))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS order_per_customer
FROM sales
GROUP BY city
