WITH orders AS (
    SELECT *, clean.email AS mailbox, '+' || regexp_replace(phone, '[^0-9]', '', 'g') AS number FROM checked_orders
),
answered AS (
    SELECT *,
        if(has_email, 'phone', 'email') AS recovered_column,
        (
            SELECT list(DISTINCT number) FROM orders other
            WHERE other.customer_id = this.customer_id AND other.mailbox = this.mailbox AND other.has_phone
        ) AS numbers,
        (
            SELECT list(DISTINCT mailbox) FROM orders other
            WHERE other.customer_id = this.customer_id AND other.number = this.number AND other.has_email
        ) AS mailboxes
    FROM orders this
    WHERE copy_no = 1 AND has_id AND has_date AND has_email <> has_phone
)
SELECT order_id, customer_id, order_date, product_name, quantity, amount, status, city, payment_method,
    if(has_email, email, mailboxes[1]) AS email,
    if(has_phone, phone, numbers[1]) AS phone,
    delivery_date, recovered_column
FROM answered
WHERE len(if(has_email, numbers, mailboxes)) = 1
