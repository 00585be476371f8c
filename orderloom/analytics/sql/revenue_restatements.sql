WITH timed AS (
    SELECT *,
        make_timestamp(epoch_us(processed_timestamp))::DATE - ((month_start + INTERVAL 1 MONTH)::DATE + 4) AS days_late
    FROM sales
)
SELECT year_month,
    coalesce(sum(amount) FILTER (days_late <= 0), 0)::BIGINT AS revenue_at_close,
    count(*) FILTER (days_late > 0) AS late_sales,
    coalesce(sum(amount) FILTER (days_late > 0), 0)::BIGINT AS late_revenue,
    sum(amount)::BIGINT AS final_revenue,
    greatest(max(days_late), 0)::INT AS max_days_late
FROM timed
GROUP BY year_month
