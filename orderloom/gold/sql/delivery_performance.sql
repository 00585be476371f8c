SELECT city,
    count(*) AS order_count,
    avg(delivery_date - order_date) AS avg_delivery_days,
    min(delivery_date - order_date)::INT AS minimum_delivery_days,
    max(delivery_date - order_date)::INT AS maximum_delivery_days,
    list_sort(list(delivery_date - order_date))[(count(*) + 1) // 2]::INT AS median_delivery_days
FROM order_history
WHERE status = 'Delivered' AND NOT delivery_before_order
GROUP BY city
