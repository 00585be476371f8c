SELECT order_id, customer_id, ordered_on AS order_date, product_name, quantity, amount,
    status, city, payment_method, email, phone, delivered_on AS delivery_date
FROM checked_orders
WHERE copy_no = 1 AND has_id AND has_date AND quantity <= 0
