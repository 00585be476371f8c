WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY order_id, customer_id, order_date) AS copies FROM order_history
),
failures AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (quantity < 1) AS quantity,
        count(*) FILTER (amount < 0) AS amount,
        count(*) FILTER (email NOT LIKE '%@%') AS email,
        count(*) FILTER (len(regexp_extract_all(phone, '[0-9]')) <> 12) AS phone,
        count(*) FILTER (delivery_before_order <> (delivery_date < order_date)) AS delivery_flag,
        count(*) FILTER (copies > 1) AS unique_key
    FROM counted
)
SELECT check_name, failed_rows, total_rows, failed_rows = 0 AS passed
FROM failures UNPIVOT (failed_rows FOR check_name IN (quantity, amount, email, phone, delivery_flag, unique_key))
