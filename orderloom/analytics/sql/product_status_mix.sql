SELECT product_name,
    count(*) FILTER (trim(status, ' ') = 'Delivered') AS delivered,
    count(*) FILTER (trim(status, ' ') = 'Cancelled') AS cancelled,
    count(*) FILTER (trim(status, ' ') = 'Returned') AS returned,
    count(*) FILTER (trim(status, ' ') NOT IN ('Delivered', 'Cancelled', 'Returned')) AS other_status,
    count(*) AS total_orders,
    cancelled / total_orders AS cancel_rate,
    returned / nullif(delivered + returned, 0) AS return_rate
FROM order_history
GROUP BY product_name
