{encode}
SELECT c.row_id, c.split,
    coalesce(e1.encoding, f1.encoding) AS te_ship_mode,
    coalesce(e2.encoding, f2.encoding) AS te_segment,
    coalesce(e3.encoding, f3.encoding) AS te_region
FROM cats c
LEFT JOIN enc e1 ON e1."column" = 'ship_mode' AND e1.category = c.ship_mode
LEFT JOIN enc e2 ON e2."column" = 'segment' AND e2.category = c.segment
LEFT JOIN enc e3 ON e3."column" = 'market_region' AND e3.category = c.market_region
JOIN enc f1 ON f1."column" = 'ship_mode' AND f1.category IS NULL
JOIN enc f2 ON f2."column" = 'segment' AND f2.category IS NULL
JOIN enc f3 ON f3."column" = 'market_region' AND f3.category IS NULL
