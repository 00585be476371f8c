-- Delivered orders of known customers, refunds included, with the month of the customer's first one.
SELECT customer_id, amount,
    date_trunc('month', order_date)::DATE AS month_start,
    min(month_start) OVER (PARTITION BY customer_id) AS cohort_start
FROM order_history
WHERE status = 'Delivered' AND customer_id IS NOT NULL
