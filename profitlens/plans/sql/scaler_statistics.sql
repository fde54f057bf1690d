{split}
SELECT 'sales' AS feature, m1 AS mean, s1 AS stddev FROM fit
UNION ALL SELECT 'quantity', m2, s2 FROM fit
UNION ALL SELECT 'discount', m3, s3 FROM fit
