{lines},
long AS (
    SELECT 'sales' AS "column", sales AS v FROM m WHERE sales IS NOT NULL
    UNION ALL SELECT 'quantity', quantity FROM m WHERE quantity IS NOT NULL
    UNION ALL SELECT 'discount', discount FROM m WHERE discount IS NOT NULL
    UNION ALL SELECT 'profit', profit FROM m WHERE profit IS NOT NULL
),
ranked AS (
    SELECT "column", v,
        row_number() OVER (PARTITION BY "column" ORDER BY v) AS r,
        count(*) OVER (PARTITION BY "column") AS n
    FROM long
)
SELECT "column",
    max(v) FILTER (WHERE r = greatest(1, ceil(0.25 * n))) AS q1,
    max(v) FILTER (WHERE r = greatest(1, ceil(0.5 * n))) AS q2,
    max(v) FILTER (WHERE r = greatest(1, ceil(0.75 * n))) AS q3
FROM ranked GROUP BY "column"
