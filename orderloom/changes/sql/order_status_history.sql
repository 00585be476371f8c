SELECT order_id,
    row_number() OVER in_time::INT AS version,
    state,
    changed_at AS valid_from,
    lead(changed_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM message_states
WHERE state IS DISTINCT FROM previous_state
WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at, message_id)
