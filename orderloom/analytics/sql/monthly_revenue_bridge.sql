WITH sold AS (
    SELECT [product_name] AS product, month_start, sum(amount) AS money, sum(quantity) AS units FROM sales GROUP BY ALL
),
earlier AS (
    SELECT product, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, money AS old_money, units AS old_units
    FROM sold
),
compared AS (
    SELECT *,
        CASE WHEN units > 0 AND old_units > 0 THEN round((units - old_units) * (old_money / old_units))::BIGINT END
            AS volume
    FROM sold FULL JOIN earlier USING (product, month_start)
)
SELECT strftime(month_start, '%Y-%m') AS year_month,
    coalesce(sum(old_money), 0)::BIGINT AS prev_revenue,
    coalesce(sum(volume), 0)::BIGINT AS volume_effect,
    coalesce(sum(money - old_money - volume), 0)::BIGINT AS price_effect,
    coalesce(sum(money) FILTER (volume IS NULL), 0)::BIGINT AS gained_products_effect,
    coalesce(-sum(old_money) FILTER (volume IS NULL), 0)::BIGINT AS lost_products_effect,
    coalesce(sum(money), 0)::BIGINT AS revenue
FROM compared
WHERE month_start <= (SELECT max(month_start) FROM sales)
GROUP BY month_start
