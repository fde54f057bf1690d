{lines}
SELECT order_date::DATE AS order_day, count(*) AS lines, coalesce(sum(m.sales), 0) AS sales,
    coalesce(sum(m.profit), 0) AS profit, max(loaded_at) AS last_loaded_at
FROM lines JOIN m USING (row_id) GROUP BY ALL
