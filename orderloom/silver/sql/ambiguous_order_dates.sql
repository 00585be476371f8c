WITH ambiguous AS (
    SELECT order_id, customer_id, date_text, day_first AS day_first_date, month_first AS month_first_date,
        coalesce(delivered_on - day_first BETWEEN 0 AND 30, false) AS day_fits,
        coalesce(delivered_on - month_first BETWEEN 0 AND 30, false) AS month_fits
    FROM checked_orders
    JOIN date_readings ON date_text = order_date
    WHERE has_id AND copy_no = 1 AND day_first <> month_first
)
SELECT * EXCLUDE (day_fits, month_fits),
    CASE
        WHEN day_fits AND NOT month_fits THEN 'day_first'
        WHEN month_fits AND NOT day_fits THEN 'month_first'
        ELSE 'undecided'
    END AS verdict
FROM ambiguous
