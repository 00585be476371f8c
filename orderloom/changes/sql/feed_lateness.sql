WITH messages AS (
    SELECT message_id, order_id, epoch_us(changed_at) AS changed, epoch_us(received_at) AS received, count(*) AS copies
    FROM order_feed
    GROUP BY ALL
),
judged AS (
    SELECT *, received - changed AS delay,
        EXISTS (
            FROM messages other
            WHERE other.order_id = this.order_id AND other.received < this.received AND other.changed > this.changed
        ) AS was_overtaken
    FROM messages this
)
SELECT make_timestamp(received)::DATE AS received_date,
    count(*) AS message_count,
    sum(copies - 1)::BIGINT AS redelivered_rows,
    count(*) FILTER (delay > 3600000000) AS late_over_hour,
    count(*) FILTER (delay > 86400000000) AS late_over_day,
    max(delay) AS max_delay_micros,
    count(*) FILTER (was_overtaken) AS out_of_order
FROM judged
GROUP BY ALL
