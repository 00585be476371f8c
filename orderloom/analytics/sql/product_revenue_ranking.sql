WITH products AS (
    SELECT product_name, sum(amount)::BIGINT AS total_revenue FROM sales WHERE product_name IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *,
        rank() OVER (ORDER BY total_revenue DESC)::INT AS revenue_rank,
        sum(total_revenue) OVER () AS whole,
        (SELECT coalesce(sum(total_revenue), 0) FROM products better WHERE better.total_revenue > this.total_revenue)
            AS ahead
    FROM products this
)
SELECT product_name, total_revenue, revenue_rank,
    total_revenue / nullif(whole, 0) AS revenue_share,
    CASE WHEN ahead * 100 < whole * 80 THEN 'A' WHEN ahead * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
