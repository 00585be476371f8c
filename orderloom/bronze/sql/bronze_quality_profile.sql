SELECT count(*) AS total_rows,
    count(*) FILTER (NOT has_id) AS null_order_ids,
    count(*) FILTER (NOT has_iso_date) AS non_iso_dates,
    count(*) FILTER (quantity <= 0) AS nonpositive_quantities,
    count(*) FILTER (amount < 0) AS negative_amounts,
    count(*) FILTER (amount IS NULL) AS null_amounts,
    count(*) FILTER (status <> clean.status) AS miscased_statuses,
    count(*) FILTER (city <> clean.city) AS untidy_cities,
    count(*) FILTER (city IS NULL) AS null_cities,
    count(*) FILTER (NOT has_email) AS invalid_emails,
    count(*) FILTER (NOT has_phone) AS invalid_phones,
    count(*) FILTER (copy_no > 1) AS duplicate_rows,
    count(*) FILTER (delivered_on < ordered_on) AS early_deliveries
FROM checked_orders
