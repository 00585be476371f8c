WITH old_cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (processed_timestamp, data_source))::VARCHAR FROM order_history)
    UNPIVOT INCLUDE NULLS (old_cell FOR column_name IN (COLUMNS(* EXCLUDE (order_id))))
),
new_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT clean.* FROM winning_messages WHERE change_type <> 'delete'))
    UNPIVOT INCLUDE NULLS (new_cell FOR column_name IN (COLUMNS(* EXCLUDE (order_id))))
),
differences AS (
    SELECT order_id, list(column_name) AS differing
    FROM old_cells JOIN new_cells USING (order_id, column_name)
    WHERE old_cell IS DISTINCT FROM new_cell
    GROUP BY order_id
),
sides AS (
    SELECT order_id,
        count(*) FILTER (sign < 0) AS old_rows,
        count(*) FILTER (sign > 0) AS new_rows,
        sum(sign * amount::BIGINT)::BIGINT AS amount_delta
    FROM (
        SELECT order_id, amount, -1 AS sign FROM order_history
        UNION ALL
        SELECT order_id, amount, 1 FROM silver_upsert
    )
    GROUP BY order_id
)
SELECT order_id,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
    old_rows, new_rows, amount_delta,
    array_to_string([
        name FOR name IN [
            'customer_id', 'order_date', 'product_name', 'quantity', 'amount', 'status', 'city', 'payment_method',
            'is_refund', 'is_valid_phone', 'email', 'phone', 'delivery_date', 'delivery_before_order'
        ] IF list_contains(differing, name)
    ], ',') AS changed_columns
FROM sides
LEFT JOIN differences USING (order_id)
WHERE old_rows <> new_rows OR differing IS NOT NULL
