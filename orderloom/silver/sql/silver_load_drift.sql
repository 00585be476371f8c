WITH sides AS (
    SELECT *, false AS is_new FROM order_history UNION ALL BY NAME SELECT *, true AS is_new FROM silver_orders
),
names AS (
    SELECT unnest(['product_name', 'status', 'city', 'payment_method', 'is_refund', 'quantity', 'amount', 'delivery_days'])
        AS column_name, unnest(range(1, 9)) AS place
),
counts AS (
    SELECT place, [product_name, status, city, payment_method, is_refund::VARCHAR][place] AS label,
        [NULL, NULL, NULL, NULL, NULL, quantity, amount, delivery_date - order_date][place] AS number,
        count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM sides, names
    GROUP BY ALL
),
gaps AS (
    SELECT *, old_rows / nullif(sum(old_rows) OVER own, 0) - new_rows / nullif(sum(new_rows) OVER own, 0) AS gap,
        sum(old_rows) OVER so_far / nullif(sum(old_rows) OVER own, 0)
            - sum(new_rows) OVER so_far / nullif(sum(new_rows) OVER own, 0) AS running_gap
    FROM counts
    WINDOW own AS (PARTITION BY place), so_far AS (PARTITION BY place ORDER BY number)
)
SELECT column_name, if(place <= 5, sum(abs(gap)) / 2, max(abs(running_gap))) AS distance,
    count(*) FILTER (old_rows = 0) AS unseen_values,
    coalesce(sum(new_rows) FILTER (old_rows = 0), 0)::BIGINT AS unseen_rows,
    count(*) FILTER (new_rows = 0) AS vanished_values
FROM names LEFT JOIN gaps USING (place)
GROUP BY column_name, place
