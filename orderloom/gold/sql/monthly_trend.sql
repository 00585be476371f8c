WITH months AS (
    SELECT year_month,
        count(*) AS total_orders,
        sum(amount)::BIGINT AS total_revenue,
        avg(amount) AS avg_order_value,
        count(DISTINCT customer_id) AS unique_customers,
        lag(total_revenue) OVER (ORDER BY year_month) AS prev_month_revenue
    FROM sales
    GROUP BY year_month
)
SELECT *,
    round(
        ((total_revenue - prev_month_revenue) / nullif(prev_month_revenue, 0) * 100)::VARCHAR::DECIMAL(38, 18), 2
    )::DOUBLE AS mom_growth_pct
FROM months
