WITH months AS (
    SELECT customer_id, year_month, sum(amount) AS revenue,
        sum(revenue) OVER (PARTITION BY customer_id ORDER BY year_month) AS so_far
    FROM customer_sales
    GROUP BY customer_id, year_month
),
moves AS (
    SELECT *,
        CASE
            WHEN so_far <= 20000 THEN 'New'
            WHEN so_far <= 50000 THEN 'Regular'
            WHEN so_far <= 100000 THEN 'Premium'
            ELSE 'VIP'
        END AS to_segment,
        lag(to_segment, 1, 'None') OVER (PARTITION BY customer_id ORDER BY year_month) AS from_segment
    FROM months
)
SELECT year_month, from_segment, to_segment, count(*) AS customer_count, sum(revenue)::BIGINT AS month_revenue
FROM moves
GROUP BY ALL
