{lines},
long AS (
    SELECT 'sales' AS c, sales AS v FROM m WHERE sales IS NOT NULL
    UNION ALL SELECT 'quantity', quantity FROM m WHERE quantity IS NOT NULL
    UNION ALL SELECT 'discount', discount FROM m WHERE discount IS NOT NULL
    UNION ALL SELECT 'profit', profit FROM m WHERE profit IS NOT NULL
),
ranked AS (
    SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY v) AS r, count(*) OVER (PARTITION BY c) AS n
    FROM long
),
q AS (
    SELECT p.label, p.p,
        max(v) FILTER (WHERE c = 'sales' AND r = greatest(1, ceil(p.p * n))) AS sales,
        max(v) FILTER (WHERE c = 'quantity' AND r = greatest(1, ceil(p.p * n))) AS quantity,
        max(v) FILTER (WHERE c = 'discount' AND r = greatest(1, ceil(p.p * n))) AS discount,
        max(v) FILTER (WHERE c = 'profit' AND r = greatest(1, ceil(p.p * n))) AS profit
    FROM ranked, (VALUES ('Q1', 0.25), ('Q2', 0.5), ('Q3', 0.75)) p(label, p)
    GROUP BY p.label, p.p
)
SELECT 'count' AS summary, count(sales)::DOUBLE AS sales, count(quantity)::DOUBLE AS quantity,
       count(discount)::DOUBLE AS discount, count(profit)::DOUBLE AS profit FROM m
UNION ALL SELECT 'mean', avg(sales), avg(quantity), avg(discount), avg(profit) FROM m
UNION ALL SELECT 'stddev', stddev_samp(sales), stddev_samp(quantity), stddev_samp(discount), stddev_samp(profit) FROM m
UNION ALL SELECT 'min', min(sales), min(quantity), min(discount), min(profit) FROM m
UNION ALL SELECT 'max', max(sales), max(quantity), max(discount), max(profit) FROM m
UNION ALL SELECT label, sales, quantity, discount, profit FROM q
