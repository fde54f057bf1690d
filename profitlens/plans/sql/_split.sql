-- Shared prefix (not a query): clean lines with the seeded hash and both splits.
{lines},
clean AS (
    SELECT * FROM m
    WHERE sales IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL AND profit IS NOT NULL
),
hashed AS (
    SELECT *, ('0x' || substr(md5('42:' || row_id::VARCHAR), 1, 8))::BIGINT AS h FROM clean
),
split AS (
    SELECT *,
        CASE WHEN h < 0.2 * 4294967296 THEN 'test' ELSE 'train' END AS split,
        CASE WHEN row_number() OVER (ORDER BY h, row_id) <= ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS exact
    FROM hashed
),
train AS (SELECT * FROM split WHERE split = 'train'),
fit AS (
    SELECT avg(sales) AS m1, avg(quantity) AS m2, avg(discount) AS m3, avg(profit) AS my,
        stddev_samp(sales) AS s1, stddev_samp(quantity) AS s2, stddev_samp(discount) AS s3,
        regr_sxy(sales, sales) AS a11, regr_sxy(sales, quantity) AS a12, regr_sxy(sales, discount) AS a13,
        regr_sxy(quantity, quantity) AS a22, regr_sxy(quantity, discount) AS a23, regr_sxy(discount, discount) AS a33,
        regr_sxy(profit, sales) AS r1, regr_sxy(profit, quantity) AS r2, regr_sxy(profit, discount) AS r3
    FROM train
),
cramer AS (
    SELECT *,
        a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13) + a13 * (a12 * a23 - a22 * a13) AS det,
        r1 * (a22 * a33 - a23 * a23) - a12 * (r2 * a33 - a23 * r3) + a13 * (r2 * a23 - a22 * r3) AS d1,
        a11 * (r2 * a33 - a23 * r3) - r1 * (a12 * a33 - a23 * a13) + a13 * (a12 * r3 - r2 * a13) AS d2,
        a11 * (a22 * r3 - r2 * a23) - a12 * (a12 * r3 - r2 * a13) + r1 * (a12 * a23 - a22 * a13) AS d3
    FROM fit
),
coef AS (
    SELECT *, d1 / det AS b1, d2 / det AS b2, d3 / det AS b3,
        my - (d1 / det) * m1 - (d2 / det) * m2 - (d3 / det) * m3 AS b0
    FROM cramer
),
pred AS (
    SELECT s.row_id, s.profit AS actual, c.b0 + c.b1 * s.sales + c.b2 * s.quantity + c.b3 * s.discount AS prediction
    FROM split s, coef c WHERE s.split = 'test'
)
