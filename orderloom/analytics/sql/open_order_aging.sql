WITH aged AS (
    SELECT *, max(order_date) OVER () - order_date AS age FROM order_history
)
SELECT city,
    CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_band,
    count(*) AS order_count,
    sum(amount)::BIGINT AS open_amount,
    min(order_date) AS oldest_order_date
FROM aged
WHERE NOT is_refund AND lower(trim(status, ' ')) IN ('pending', 'shipped', 'on hold')
GROUP BY ALL
