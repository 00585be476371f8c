WITH visits AS (
    SELECT customer_id, order_date,
        (order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date))::INT AS gap
    FROM customer_sales
    GROUP BY customer_id, order_date
)
SELECT customer_id,
    count(*) AS purchase_days,
    list(gap ORDER BY order_date)[2] AS first_gap_days,
    max(gap) AS max_gap_days,
    median(gap) AS median_gap_days,
    (SELECT max(order_date) FROM order_history) - max(order_date) > 2 * median(gap) AS is_overdue
FROM visits
GROUP BY customer_id
HAVING count(*) >= 2
