WITH counts AS (
    SELECT count(*) AS kept,
        count(*) FILTER (NOT has_iso_date) AS order_date_reformatted,
        count(*) FILTER (quantity IS NULL OR quantity < 1) AS quantity_set_to_one,
        count(*) FILTER (amount IS NULL) AS amount_set_to_zero,
        count(*) FILTER (amount < 0) AS amount_taken_as_refund,
        count(*) FILTER (status IS NULL) AS status_set_to_unknown,
        count(*) FILTER (city IS NULL) AS city_set_to_unknown,
        count(*) FILTER (payment_method IS NULL) AS payment_method_set_to_unknown,
        count(*) FILTER (status <> clean.status) AS status_tidied,
        count(*) FILTER (city <> clean.city) AS city_tidied,
        count(*) FILTER (payment_method <> clean.payment_method) AS payment_method_tidied,
        count(*) FILTER (email <> clean.email) AS email_tidied,
        count(*) FILTER (delivered_on IS NULL) AS delivery_date_assumed
    FROM checked_orders
    WHERE is_admitted AND copy_no = 1
)
SELECT repair, order_count, order_count / nullif(kept, 0) AS order_share
FROM counts UNPIVOT (order_count FOR repair IN (COLUMNS(* EXCLUDE (kept))))
