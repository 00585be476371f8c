WITH merged AS (
    SELECT customer_id, count(*) AS new_orders, sum(amount)::BIGINT AS new_value,
        CASE
            WHEN new_value <= 20000 THEN 'New'
            WHEN new_value <= 50000 THEN 'Regular'
            WHEN new_value <= 100000 THEN 'Premium'
            ELSE 'VIP'
        END AS new_segment
    FROM silver_upsert
    WHERE status = 'Delivered' AND NOT is_refund
    GROUP BY customer_id
)
SELECT coalesce(customer_clv.customer_id, merged.customer_id) AS customer_id,
    CASE WHEN total_orders IS NULL THEN 'added' WHEN new_orders IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    total_orders AS old_orders, new_orders,
    lifetime_value AS old_value, new_value,
    customer_segment AS old_segment, new_segment
FROM customer_clv
FULL JOIN merged ON customer_clv.customer_id IS NOT DISTINCT FROM merged.customer_id
WHERE total_orders IS DISTINCT FROM new_orders OR lifetime_value IS DISTINCT FROM new_value
