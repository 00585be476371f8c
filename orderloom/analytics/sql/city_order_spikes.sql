WITH daily AS (
    SELECT city, order_date, count(*) AS order_count FROM order_history GROUP BY ALL
)
SELECT today.city, today.order_date, today.order_count,
    coalesce(sum(past.order_count), 0) / 28 AS baseline,
    today.order_count >= 5 AND today.order_count > 3 * baseline AS is_spike
FROM daily today
LEFT JOIN daily past ON past.city = today.city AND today.order_date - past.order_date BETWEEN 1 AND 28
WHERE today.order_date >= (SELECT min(order_date) FROM order_history) + 28
GROUP BY today.city, today.order_date, today.order_count
