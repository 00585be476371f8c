SELECT coalesce(strftime(ordered_on, '%Y-%m'), 'unreadable') AS order_month,
    CASE
        WHEN NOT is_admitted THEN 'rejected'
        WHEN copy_no > 1 THEN 'duplicate'
        WHEN amount < 0 THEN 'refund'
        WHEN lower(status) = 'delivered' THEN 'revenue'
        WHEN lower(trim(status, ' ')) = 'delivered' THEN 'padded_delivered'
        ELSE 'other_status'
    END AS bucket,
    count(*) AS row_count,
    sum(clean.amount)::BIGINT AS gross_amount
FROM checked_orders
GROUP BY ALL
