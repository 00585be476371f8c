SELECT customer_id,
    count(*) AS total_orders,
    sum(amount)::BIGINT AS lifetime_value,
    avg(amount) AS average_order_value,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    count(DISTINCT product_name) AS unique_product_purchased,
    count(DISTINCT city) AS cities_ordered_from,
    (last_order_date - first_order_date)::INT AS customer_tenure_dayes,
    CASE
        WHEN lifetime_value <= 20000 THEN 'New'
        WHEN lifetime_value <= 50000 THEN 'Regular'
        WHEN lifetime_value <= 100000 THEN 'Premium'
        ELSE 'VIP'
    END AS customer_segment,
    round((total_orders / (customer_tenure_dayes + 1))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS order_frequency
FROM sales
GROUP BY customer_id
