WITH placed AS (
    SELECT order_id, min(changed_at) AS placed_at, epoch_us(placed_at) + 240 * 3600000000 AS deadline
    FROM message_states
    WHERE change_type = 'insert'
    GROUP BY order_id
),
matched AS (
    SELECT *, (
        SELECT min(changed_at)
        FROM order_feed closing
        WHERE closing.order_id = placed.order_id
            AND (change_type = 'delete' OR lower(trim(status, ' ')) IN ('delivered', 'cancelled', 'returned'))
            AND epoch_us(changed_at) BETWEEN epoch_us(placed_at) AND deadline
    ) AS closed_at
    FROM placed
)
SELECT order_id, placed_at, closed_at,
    CASE
        WHEN closed_at IS NOT NULL THEN 'closed'
        WHEN (SELECT max(epoch_us(changed_at)) FROM order_feed) > deadline THEN 'overdue'
        ELSE 'waiting'
    END AS outcome
FROM matched
