WITH names AS (
    SELECT column_name FROM (DESCRIBE raw_orders)
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
tops AS (
    SELECT column_name, cell AS top_value, count(*) AS top_count
    FROM cells
    WHERE cell IS NOT NULL
    GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1
)
SELECT names.column_name,
    count(cells.column_name) - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INT AS max_length,
    any_value(top_value) AS top_value,
    coalesce(any_value(top_count), 0) AS top_count
FROM names
LEFT JOIN cells ON cells.column_name = names.column_name
LEFT JOIN tops ON tops.column_name = names.column_name
GROUP BY names.column_name
