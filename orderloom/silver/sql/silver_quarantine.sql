SELECT order_id, customer_id, order_date, product_name, quantity, amount,
    status, city, payment_method, email, phone, delivery_date,
    CASE
        WHEN NOT has_id THEN 'missing_order_id'
        WHEN NOT has_date THEN 'bad_order_date'
        WHEN NOT has_email THEN 'bad_email'
        WHEN NOT has_phone THEN 'bad_phone'
        ELSE 'duplicate'
    END AS reject_reason
FROM checked_orders
WHERE NOT is_admitted OR copy_no > 1
