{lines},
long AS (
    SELECT 'sales' AS "column", sales AS v FROM m WHERE sales IS NOT NULL
    UNION ALL SELECT 'quantity', quantity FROM m WHERE quantity IS NOT NULL
    UNION ALL SELECT 'discount', discount FROM m WHERE discount IS NOT NULL
    UNION ALL SELECT 'profit', profit FROM m WHERE profit IS NOT NULL
),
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
)
SELECT "column", bin::INTEGER AS bin, lo, hi, c::BIGINT AS count, c / (n * w) AS density FROM hc
