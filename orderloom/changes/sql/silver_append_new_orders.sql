WITH fates AS (
    SELECT order_date, amount, 'stored' AS fate FROM order_history
    UNION ALL
    SELECT order_date, amount,
        CASE WHEN EXISTS (
            FROM order_history stored
            WHERE stored.order_id = offered.order_id
                AND stored.customer_id IS NOT DISTINCT FROM offered.customer_id
                AND stored.order_date = offered.order_date
        ) THEN 'skipped' ELSE 'added' END
    FROM silver_orders offered
)
SELECT strftime(order_date, '%Y-%m') AS order_month,
    count(*) FILTER (fate = 'stored') AS rows_before,
    count(*) FILTER (fate = 'added') AS rows_added,
    count(*) FILTER (fate = 'skipped') AS rows_skipped,
    count(*) FILTER (fate <> 'skipped') AS rows_after,
    sum(amount) FILTER (fate <> 'skipped')::BIGINT AS amount_after
FROM fates
GROUP BY ALL
