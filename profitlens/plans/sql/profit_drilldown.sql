-- grouping() gives one bit per level summed away, the finest level lowest.
{lines}
SELECT CASE grouping(category, sub_category, product_code)
        WHEN 0 THEN 'product' WHEN 1 THEN 'sub_category' WHEN 3 THEN 'category' ELSE 'total' END AS level,
    category, sub_category, product_code,
    count(*) AS lines, count(*) FILTER (m.profit < 0) AS loss_lines,
    sum(m.sales) AS sales, sum(m.profit) AS profit, sum(m.profit) / nullif(sum(m.sales), 0) AS margin
FROM lines JOIN m USING (row_id)
WHERE m.sales IS NOT NULL AND m.profit IS NOT NULL
GROUP BY ROLLUP (category, sub_category, product_code)
