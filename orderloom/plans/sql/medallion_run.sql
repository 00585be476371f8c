WITH delivered AS (
    SELECT *, date_trunc('month', order_date) AS month, min(month) OVER (PARTITION BY customer_id) AS cohort
    FROM silver_orders
    WHERE status = 'Delivered'
),
sold AS (
    FROM delivered WHERE NOT is_refund
),
stored (table_name, layer, row_count, control_total) AS (
    SELECT 'bronze_orders', 'bronze', count(*), sum(amount) FROM raw_orders
    UNION ALL SELECT 'silver_orders', 'silver', count(*), sum(amount) FROM silver_orders
    UNION ALL SELECT 'daily_sales', 'gold', count(DISTINCT order_date), sum(amount) FROM sold
    UNION ALL SELECT 'customer_clv', 'gold', count(DISTINCT [customer_id]), sum(amount) FROM sold
    UNION ALL SELECT 'product_performance', 'gold', count(DISTINCT [product_name]), sum(amount) FROM sold
    UNION ALL SELECT 'city_performance', 'gold', count(DISTINCT city), sum(amount) FROM sold
    UNION ALL SELECT 'payment_analysis', 'gold', count(DISTINCT payment_method), sum(amount) FROM sold
    UNION ALL SELECT 'monthly_trend', 'gold', count(DISTINCT month), sum(amount) FROM sold
    UNION ALL SELECT 'status_summary', 'gold', count(DISTINCT status), sum(amount) FROM silver_orders
    UNION ALL SELECT 'delivery_performance', 'gold', count(DISTINCT city), count(*)
        FROM delivered WHERE NOT delivery_before_order
    UNION ALL SELECT 'cohort_analysis', 'gold', count(DISTINCT [cohort, month]), sum(amount)
        FROM delivered WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'quality_dashboard', 'gold', 1, count(*) FROM silver_orders
)
SELECT table_name, layer, row_count, coalesce(control_total, 0)::BIGINT AS control_total FROM stored
