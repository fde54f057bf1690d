{split}
SELECT 'intercept' AS term, b0 AS coefficient FROM coef
UNION ALL SELECT 'sales', b1 FROM coef
UNION ALL SELECT 'quantity', b2 FROM coef
UNION ALL SELECT 'discount', b3 FROM coef
