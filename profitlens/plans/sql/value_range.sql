{lines}
SELECT 'sales' AS "column", min(sales) AS lo, max(sales) AS hi FROM m
UNION ALL SELECT 'quantity', min(quantity), max(quantity) FROM m
UNION ALL SELECT 'discount', min(discount), max(discount) FROM m
UNION ALL SELECT 'profit', min(profit), max(profit) FROM m
