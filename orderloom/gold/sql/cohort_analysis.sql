SELECT strftime(cohort_start, '%Y-%m') AS cohort_month,
    strftime(month_start, '%Y-%m') AS order_month,
    count(DISTINCT customer_id) AS active_customers,
    sum(amount)::BIGINT AS cohort_revenue
FROM cohort_orders
GROUP BY ALL
