SELECT grouping(year_month, city, payment_method)::INT AS grouping_level,
    year_month, city, payment_method,
    count(*) AS total_orders,
    sum(amount)::BIGINT AS total_revenue,
    sum(quantity)::BIGINT AS total_quantity,
    count(DISTINCT customer_id) AS unique_customers
FROM sales
GROUP BY CUBE (year_month, city, payment_method)
HAVING count(*) > 0
