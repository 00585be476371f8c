WITH spread AS (
    SELECT *, unnest(range(6)) AS hours_back FROM checked_rows WHERE change_type <> 'delete'
)
SELECT to_timestamp((floor(epoch(received_at) / 3600) - hours_back) * 3600) AS period_start,
    count(*) AS row_count,
    count(*) FILTER (NOT has_id) AS missing_ids,
    count(*) FILTER (NOT has_date) AS bad_dates,
    count(*) FILTER (NOT has_email) AS bad_emails,
    count(*) FILTER (NOT has_phone) AS bad_phones,
    count(*) FILTER (NOT is_admitted) AS rejected_rows,
    rejected_rows * 4 > row_count AS is_alert
FROM spread
GROUP BY period_start
