-- Each product that a customer ever bought, once, with its number of buyers and the number of baskets.
SELECT customer_id, product_name,
    count(*) OVER (PARTITION BY product_name) AS buyers,
    count(DISTINCT customer_id) OVER () AS baskets
FROM customer_sales
WHERE product_name IS NOT NULL
GROUP BY customer_id, product_name
