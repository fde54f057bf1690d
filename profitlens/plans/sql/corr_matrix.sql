{lines},
long AS (
    SELECT row_id, 'profit' AS c, profit AS v FROM m
    UNION ALL SELECT row_id, 'sales', sales FROM m
    UNION ALL SELECT row_id, 'quantity', quantity FROM m
    UNION ALL SELECT row_id, 'discount', discount FROM m
),
vals AS (SELECT row_id, c, v AS v FROM long),
pairs AS (
    SELECT a.c AS col_a, b.c AS col_b, a.v AS x, b.v AS y
    FROM vals a JOIN vals b USING (row_id)
    WHERE a.v IS NOT NULL AND b.v IS NOT NULL
),
stats AS (
    SELECT col_a, col_b, count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, corr(x, y) AS r
    FROM pairs GROUP BY col_a, col_b
),
names AS (SELECT * FROM (VALUES ('profit'), ('sales'), ('quantity'), ('discount')) t(c))
SELECT a.c AS col_a, b.c AS col_b,
    CASE WHEN s.n IS NULL OR s.n < 2 OR s.vx = 0 OR s.vy = 0 THEN NULL
         WHEN a.c = b.c THEN 1.0 ELSE s.r END AS corr,
    CASE WHEN s.n IS NULL OR s.n < 2 OR s.vx = 0 OR s.vy = 0 THEN NULL
         WHEN a.c = b.c THEN '1.00' ELSE printf('%.2f', s.r) END AS label
FROM names a CROSS JOIN names b
LEFT JOIN stats s ON s.col_a = a.c AND s.col_b = b.c
