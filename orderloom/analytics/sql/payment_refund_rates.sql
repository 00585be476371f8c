SELECT payment_method,
    strftime(order_date, '%Y-%m') AS year_month,
    count(*) FILTER (NOT is_refund) AS sale_count,
    coalesce(sum(amount) FILTER (NOT is_refund), 0)::BIGINT AS sale_amount,
    count(*) FILTER (is_refund) AS refund_count,
    coalesce(sum(amount) FILTER (is_refund), 0)::BIGINT AS refund_amount,
    sale_amount - refund_amount AS net_amount,
    refund_count / count(*) AS refund_rate
FROM order_history
WHERE is_refund OR status = 'Delivered'
GROUP BY payment_method, year_month
