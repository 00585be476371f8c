WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS sales_date FROM sales
)
SELECT sales_date,
    coalesce(sum(amount) FILTER (order_date = sales_date), 0)::BIGINT AS revenue,
    coalesce(sum(amount) FILTER (order_date > sales_date - 7), 0)::BIGINT AS revenue_7d,
    coalesce(sum(amount) FILTER (year(order_date) = year(sales_date)), 0)::BIGINT AS revenue_ytd,
    count(DISTINCT customer_id) FILTER (order_date > sales_date - 30) AS active_customers_30d
FROM calendar
LEFT JOIN sales ON order_date BETWEEN sales_date - 365 AND sales_date
GROUP BY sales_date
