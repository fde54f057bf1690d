{split}
SELECT 'intercept' AS term, my AS coefficient FROM coef
UNION ALL SELECT 'sales', b1 * s1 FROM coef
UNION ALL SELECT 'quantity', b2 * s2 FROM coef
UNION ALL SELECT 'discount', b3 * s3 FROM coef
