{split}
SELECT s.row_id, s.split,
    CASE WHEN f.s1 > 0 THEN (s.sales - f.m1) / f.s1 ELSE 0 END AS z_sales,
    CASE WHEN f.s2 > 0 THEN (s.quantity - f.m2) / f.s2 ELSE 0 END AS z_quantity,
    CASE WHEN f.s3 > 0 THEN (s.discount - f.m3) / f.s3 ELSE 0 END AS z_discount
FROM split s, fit f
