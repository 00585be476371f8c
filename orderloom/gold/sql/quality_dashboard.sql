SELECT count(*) AS total_records,
    sum(is_valid_phone::INT)::BIGINT AS valid_phones,
    sum(is_refund::INT)::BIGINT AS refund_records,
    sum(delivery_before_order::INT)::BIGINT AS delivery_date_errors,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT order_id) AS unique_orders,
    round((refund_records / total_records * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS refund_rate_pct
FROM order_history
