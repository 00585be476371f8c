SELECT payment_method,
    count(*) AS total_transactions,
    sum(amount)::BIGINT AS total_amount,
    avg(amount) AS average_transaction_value,
    count(*) FILTER (is_refund) AS refund_count,
    coalesce(sum(amount) FILTER (is_refund), 0)::BIGINT AS refund_amount,
    round(refund_count / total_transactions * 100, 2) AS refund_rate
FROM sales
GROUP BY payment_method
