-- The stored orders that count as revenue.
SELECT *, strftime(order_date, '%Y-%m') AS year_month, date_trunc('month', order_date)::DATE AS month_start
FROM order_history
WHERE status = 'Delivered' AND NOT is_refund
