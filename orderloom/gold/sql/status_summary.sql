SELECT status,
    count(*) AS order_count,
    sum(amount)::BIGINT AS total_amount,
    avg(amount) AS average_amount,
    round((count(*) / sum(count(*)) OVER () * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS percentage
FROM order_history
GROUP BY status
