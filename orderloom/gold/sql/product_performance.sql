SELECT product_name,
    count(*) AS total_orders,
    sum(amount)::BIGINT AS total_revenue,
    sum(quantity)::BIGINT AS total_unit_sold,
    avg(amount) AS average_selling_price,
    count(DISTINCT customer_id) AS unique_customers,
    round((total_revenue / nullif(total_unit_sold, 0))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS revenue_per_unit,
    rank() OVER (PARTITION BY product_name ORDER BY sum(amount) DESC)::INT AS revenue_rank
FROM sales
GROUP BY product_name
