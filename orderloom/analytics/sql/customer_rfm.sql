WITH customers AS (
    SELECT customer_id,
        ((SELECT max(order_date) FROM order_history) - max(order_date))::INT AS recency_days,
        count(*) AS frequency,
        sum(amount)::BIGINT AS monetary
    FROM customer_sales
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
