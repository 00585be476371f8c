SELECT order_date AS date_text, matched_format, parsed_date, count(*) AS row_count
FROM raw_orders
LEFT JOIN date_readings ON date_readings.date_text = order_date
GROUP BY ALL
