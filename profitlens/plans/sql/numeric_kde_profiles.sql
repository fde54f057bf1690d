{lines},
long AS (
    SELECT 'sales' AS "column", sales AS v FROM m WHERE sales IS NOT NULL
    UNION ALL SELECT 'quantity', quantity FROM m WHERE quantity IS NOT NULL
    UNION ALL SELECT 'discount', discount FROM m WHERE discount IS NOT NULL
    UNION ALL SELECT 'profit', profit FROM m WHERE profit IS NOT NULL
),
ks AS (
    SELECT "column", count(*) AS n, min(v) AS a, max(v) AS b,
        CASE WHEN count(*) >= 2 AND stddev_samp(v) > 0 THEN stddev_samp(v) * pow(count(*), -0.2) END AS h
    FROM long GROUP BY "column"
),
kg AS (SELECT "column", n, h, i, a + i * (b - a) / 499 AS x FROM ks, range(500) t(i)),
kc AS (
    SELECT kg."column", kg.i, kg.x,
        CASE WHEN kg.h IS NOT NULL THEN sum(exp(-0.5 * pow((kg.x - long.v) / kg.h, 2))) / (kg.n * kg.h * sqrt(2 * pi())) END AS density
    FROM kg JOIN long ON long."column" = kg."column"
    GROUP BY kg."column", kg.i, kg.x, kg.h, kg.n
)
SELECT "column", i::INTEGER AS i, x, density FROM kc
