WITH counts AS (
    SELECT [
        count(*),
        count(*) FILTER (copy_no = 1),
        count(*) FILTER (copy_no = 1 AND has_id),
        count(*) FILTER (copy_no = 1 AND has_id AND has_date),
        count(*) FILTER (copy_no = 1 AND has_id AND has_date AND has_email),
        count(*) FILTER (copy_no = 1 AND is_admitted)
    ] AS survivors
    FROM checked_orders
),
stages AS (
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS stage_no,
        unnest(['raw', 'deduplicated', 'order_id', 'order_date', 'email', 'phone']) AS stage,
        unnest(survivors) AS rows_left
    FROM counts
)
SELECT *, lag(rows_left, 1, rows_left) OVER (ORDER BY stage_no) - rows_left AS rows_dropped FROM stages
