WITH daily AS (
    SELECT customer_id, order_date, email, phone
    FROM order_history
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY order_id DESC, email DESC, phone DESC) = 1
),
starts AS (
    FROM daily
    QUALIFY [email, phone] IS DISTINCT FROM lag([email, phone]) OVER (PARTITION BY customer_id ORDER BY order_date)
)
SELECT customer_id,
    row_number() OVER in_time::INT AS version,
    email, phone,
    order_date AS valid_from,
    lead(order_date) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date)
