-- Every date text of the export and the feed, with each way to read it and the one that wins.
WITH texts AS (
    SELECT unnest([order_date, delivery_date]) AS date_text FROM raw_orders
    UNION
    SELECT unnest([order_date, delivery_date]) FROM order_feed
),
shapes AS (
    SELECT date_text,
        regexp_extract(date_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', ['a', 'b', 'c']) AS dashed,
        regexp_extract(date_text, '^([0-9]{2})/([0-9]{2})/([0-9]{4})$', ['a', 'b', 'c']) AS year_last,
        regexp_extract(date_text, '^([0-9]{4})/([0-9]{2})/([0-9]{2})$', ['a', 'b', 'c']) AS slashed,
        regexp_extract(
            date_text,
            '(?s)^[\x00-\x20\x7f]*([+-]?[0-9]{4,7})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?[\x00-\x20\x7f]*$',
            ['a', 'b', 'c']
        ) AS loose
    FROM texts
),
numbers AS (
    SELECT date_text, try_cast(COLUMNS(* EXCLUDE (date_text)) AS STRUCT(a INT, b INT, c INT)) FROM shapes
),
readings AS (
    SELECT date_text,
        try(make_date(dashed.a, dashed.b, dashed.c)) AS iso,
        try(make_date(year_last.c, year_last.b, year_last.a)) AS day_first,
        try(make_date(year_last.c, year_last.a, year_last.b)) AS month_first,
        try(make_date(slashed.a, slashed.b, slashed.c)) AS year_first,
        try(make_date(loose.a, coalesce(loose.b, 1), coalesce(loose.c, 1))) AS loose_iso
    FROM numbers
)
SELECT *,
    coalesce(iso, day_first, month_first, year_first, loose_iso) AS parsed_date,
    CASE
        WHEN iso IS NOT NULL THEN 'yyyy-MM-dd'
        WHEN day_first IS NOT NULL THEN 'dd/MM/yyyy'
        WHEN month_first IS NOT NULL THEN 'MM/dd/yyyy'
        WHEN year_first IS NOT NULL THEN 'yyyy/MM/dd'
        WHEN loose_iso IS NOT NULL THEN 'loose_iso'
    END AS matched_format
FROM readings
