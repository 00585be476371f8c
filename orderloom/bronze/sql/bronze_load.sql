SELECT order_id, customer_id, order_date, product_name, quantity, amount,
    status, city, payment_method, email, phone, delivery_date
FROM raw_orders
