-- The checked rows of the export, with the copies of each order numbered.
SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, order_date) AS copy_no
FROM checked_rows
WHERE message_id IS NULL
