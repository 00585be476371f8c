-- The load time differs from run to run and is left out.
SELECT * EXCLUDE (processed_timestamp) FROM order_history ANTI JOIN winning_messages USING (order_id)
UNION ALL
SELECT clean.*, 'ecommerce_orders' FROM winning_messages WHERE change_type <> 'delete'
