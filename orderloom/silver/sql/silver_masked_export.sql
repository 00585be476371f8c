SELECT strftime(order_date, '%Y-%m') AS order_month,
    order_id, customer_id, order_date, product_name, quantity, amount, status, city, payment_method, is_refund,
    CASE WHEN email LIKE '%@%' THEN string_split(email, '@')[-1] END AS email_domain,
    nullif(regexp_extract(regexp_replace(phone, '[^0-9]', '', 'g'), '[0-9]{4}$'), '') AS phone_last4
FROM order_history
