WITH usage AS (
    SELECT customer_id, kind, name, count(*) AS uses
    FROM order_history UNPIVOT (name FOR kind IN (product_name, city, payment_method))
    WHERE name NOT IN ('', 'Unknown')
    GROUP BY ALL
),
favourites AS (
    SELECT customer_id,
        first(name ORDER BY uses DESC, name) FILTER (kind = 'product_name') AS top_product,
        first(name ORDER BY uses DESC, name) FILTER (kind = 'city') AS top_city,
        first(name ORDER BY uses DESC, name) FILTER (kind = 'payment_method') AS top_payment_method
    FROM usage
    GROUP BY customer_id
)
SELECT customer_id,
    count(*) OVER own AS order_count,
    count(*) FILTER (is_refund) OVER own AS refund_count,
    count(*) FILTER (status = 'Cancelled') OVER own AS cancelled_count,
    order_date AS last_order_date, email AS latest_email, phone AS latest_phone,
    top_product, top_city, top_payment_method
FROM order_history
LEFT JOIN favourites USING (customer_id)
WHERE customer_id IS NOT NULL
WINDOW own AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (own ORDER BY order_date DESC, order_id DESC, email DESC, phone DESC) = 1
