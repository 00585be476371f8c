-- Each message about an order once, with the state it leaves the order in and the state before.
WITH stated AS (
    SELECT DISTINCT message_id, order_id, change_type, changed_at, amount,
        if(change_type = 'delete', 'deleted', coalesce(lower(trim(status, ' ')), 'unknown')) AS state
    FROM order_feed
    WHERE order_id IS NOT NULL
)
SELECT *, lag(state) OVER (PARTITION BY order_id ORDER BY changed_at, message_id) AS previous_state
FROM stated
