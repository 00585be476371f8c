WITH calendar AS (
    SELECT city,
        unnest(generate_series(min(month_start), (SELECT max(month_start) FROM sales), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM sales
    GROUP BY city
),
months AS (
    SELECT city, month_start, coalesce(sum(amount), 0)::BIGINT AS revenue
    FROM calendar LEFT JOIN sales USING (city, month_start)
    GROUP BY ALL
)
SELECT city, strftime(month_start, '%Y-%m') AS year_month, revenue,
    lag(revenue, 1) OVER in_time AS prev_month_revenue,
    lag(revenue, 12) OVER in_time AS prev_year_revenue,
    (revenue - prev_month_revenue) / nullif(prev_month_revenue, 0) AS mom_growth,
    (revenue - prev_year_revenue) / nullif(prev_year_revenue, 0) AS yoy_growth
FROM months
WINDOW in_time AS (PARTITION BY city ORDER BY month_start)
