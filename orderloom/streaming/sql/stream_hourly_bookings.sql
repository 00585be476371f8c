WITH placed AS (
    SELECT DISTINCT message_id, changed_at, amount,
        epoch_us(received_at) - epoch_us(changed_at) > 86400000000 AS is_late
    FROM order_feed
    WHERE change_type = 'insert' AND order_id IS NOT NULL
)
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
    count(*) FILTER (NOT is_late) AS booked_orders,
    coalesce(sum(amount) FILTER (NOT is_late AND amount > 0), 0)::BIGINT AS booked_amount,
    count(*) FILTER (is_late) AS late_orders
FROM placed
GROUP BY ALL
