{lines},
long AS (SELECT 'profit' AS "column", profit AS v FROM m WHERE profit IS NOT NULL),
hs AS (
    SELECT "column", count(*) AS n,
        CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS start_,
        CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS end_
    FROM long GROUP BY "column"
),
hg AS (
    SELECT "column", n, i AS bin, (end_ - start_) / 100 AS w,
        start_ + i * ((end_ - start_) / 100) AS lo, start_ + (i + 1) * ((end_ - start_) / 100) AS hi
    FROM hs, range(100) t(i)
),
hc AS (
    SELECT hg."column", hg.bin, hg.lo, hg.hi, hg.n, hg.w, count(long.v) AS c
    FROM hg LEFT JOIN long ON long."column" = hg."column" AND long.v >= hg.lo
        AND (long.v < hg.hi OR hg.bin = 99)
    GROUP BY ALL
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
SELECT 'histogram' AS series, bin::INTEGER AS i, lo AS x, c / (n * w) AS density FROM hc
UNION ALL SELECT 'kde', i::INTEGER, x, density FROM kc
