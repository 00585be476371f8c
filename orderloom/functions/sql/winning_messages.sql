-- Each order's latest usable message.
SELECT *
FROM checked_rows
WHERE message_id IS NOT NULL AND has_id AND (change_type = 'delete' OR is_admitted)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, message_id DESC) = 1
