WITH months AS (
    SELECT city, strftime(order_date, '%Y-%m') AS year_month, count(*) AS n,
        list_sort(list((delivery_date - order_date)::INT)) AS waits
    FROM order_history
    WHERE status = 'Delivered' AND delivery_date > order_date
    GROUP BY ALL
)
SELECT city, year_month, n AS order_count,
    waits[(n * 50 + 99) // 100] AS p50_days,
    waits[(n * 90 + 99) // 100] AS p90_days,
    waits[(n * 99 + 99) // 100] AS p99_days,
    len([wait FOR wait IN waits IF wait <= 7]) / n AS within_week_share
FROM months
