WITH calendar AS (
    SELECT cohort_start, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(cohort_start, (SELECT max(month_start) FROM cohort_orders), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM cohort_orders
    GROUP BY cohort_start
)
SELECT strftime(cohort_start, '%Y-%m') AS cohort_month,
    date_diff('month', cohort_start, month_start)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention_rate,
    sum(sum(amount)) OVER (PARTITION BY cohort_start ORDER BY month_start) / cohort_size AS cumulative_value
FROM calendar
LEFT JOIN cohort_orders USING (cohort_start, month_start)
GROUP BY cohort_start, month_start, cohort_size
