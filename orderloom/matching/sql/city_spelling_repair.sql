WITH RECURSIVE spellings AS (
    SELECT city, count(*) AS row_count FROM order_history GROUP BY city
),
pointers AS (
    SELECT a.city, first(b.city ORDER BY b.row_count DESC, b.city) AS target
    FROM spellings a
    JOIN spellings b ON b.row_count > a.row_count AND abs(length(a.city) - length(b.city)) <= 1
    WHERE a.city NOT IN ('', 'Unknown') AND b.city NOT IN ('', 'Unknown')
        AND list_bool_or([
            a.city[:i - 1] = b.city[:i - 1]
            AND (a.city[i + 1:] = b.city[i + 1:] OR a.city[i + 1:] = b.city[i:] OR a.city[i:] = b.city[i + 1:])
            FOR i IN range(1, length(a.city) + 2)
        ])
    GROUP BY a.city
),
walks AS (
    SELECT city, row_count, city AS canonical_city, 0 AS hops FROM spellings
    UNION ALL
    SELECT walks.city, row_count, target, hops + 1 FROM walks JOIN pointers ON pointers.city = canonical_city
)
SELECT * FROM walks QUALIFY hops = max(hops) OVER (PARTITION BY city)
