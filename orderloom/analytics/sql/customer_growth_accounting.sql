WITH calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month FROM customer_sales
),
standings AS (
    SELECT month, customer_id,
        bool_or(month_start = month) AS is_active,
        bool_or(month_start = month - INTERVAL 1 MONTH) AS was_active,
        bool_or(month_start < month) AS is_known
    FROM calendar JOIN customer_sales ON month_start <= month
    GROUP BY month, customer_id
)
SELECT strftime(month, '%Y-%m') AS year_month,
    count(*) FILTER (is_active) AS active_customers,
    count(*) FILTER (is_active AND NOT is_known) AS new_customers,
    count(*) FILTER (is_active AND was_active) AS retained_customers,
    count(*) FILTER (is_active AND is_known AND NOT was_active) AS returning_customers,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed_customers
FROM standings
GROUP BY month
