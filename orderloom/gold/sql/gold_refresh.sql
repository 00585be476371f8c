WITH marts (table_name, row_count, control_total) AS (
    SELECT 'daily_sales', count(*), sum(total_revenue) FROM daily_sales
    UNION ALL SELECT 'customer_clv', count(*), sum(lifetime_value) FROM customer_clv
    UNION ALL SELECT 'product_performance', count(*), sum(total_revenue) FROM product_performance
    UNION ALL SELECT 'city_performance', count(*), sum(total_revenue) FROM city_performance
    UNION ALL SELECT 'payment_analysis', count(*), sum(total_amount) FROM payment_analysis
    UNION ALL SELECT 'monthly_trend', count(*), sum(total_revenue) FROM monthly_trend
    UNION ALL SELECT 'status_summary', count(*), sum(total_amount) FROM status_summary
    UNION ALL SELECT 'delivery_performance', count(*), sum(order_count) FROM delivery_performance
    UNION ALL SELECT 'cohort_analysis', count(*), sum(cohort_revenue) FROM cohort_analysis
    UNION ALL SELECT 'quality_dashboard', count(*), sum(total_records) FROM quality_dashboard
)
SELECT table_name, row_count, coalesce(control_total, 0)::BIGINT AS control_total FROM marts
