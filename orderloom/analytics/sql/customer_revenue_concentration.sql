WITH customers AS (
    SELECT customer_id, sum(amount)::BIGINT AS lifetime_value FROM customer_sales GROUP BY customer_id
)
SELECT *,
    row_number() OVER best_first AS value_rank,
    sum(lifetime_value) OVER best_first::BIGINT AS cumulative_value,
    cumulative_value / nullif(sum(lifetime_value) OVER (), 0) AS cumulative_share
FROM customers
WINDOW best_first AS (ORDER BY lifetime_value DESC, customer_id)
