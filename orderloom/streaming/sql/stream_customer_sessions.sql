WITH placed AS (
    SELECT DISTINCT message_id, customer_id, changed_at, amount
    FROM order_feed
    WHERE change_type = 'insert' AND customer_id IS NOT NULL
),
paused AS (
    SELECT *, epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER in_time AS pause
    FROM placed
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY customer_id ORDER BY changed_at) AS session_no
    FROM paused
)
SELECT customer_id,
    min(changed_at) AS session_start,
    max(changed_at) AS session_end,
    count(*) AS order_count,
    coalesce(sum(amount) FILTER (amount > 0), 0)::BIGINT AS total_amount
FROM numbered
GROUP BY customer_id, session_no
