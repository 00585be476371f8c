SELECT city, year_month,
    row_number() OVER (PARTITION BY city, year_month ORDER BY sum(amount) DESC, product_name)::INT AS place,
    product_name,
    sum(amount)::BIGINT AS revenue,
    sum(quantity)::BIGINT AS units,
    sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY city, year_month), 0) AS revenue_share
FROM sales
WHERE product_name IS NOT NULL
GROUP BY city, year_month, product_name
QUALIFY place <= 3
