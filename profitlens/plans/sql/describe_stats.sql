{lines}
SELECT 'count' AS summary, count(sales)::DOUBLE AS sales, count(quantity)::DOUBLE AS quantity,
       count(discount)::DOUBLE AS discount, count(profit)::DOUBLE AS profit FROM m
UNION ALL SELECT 'mean', avg(sales), avg(quantity), avg(discount), avg(profit) FROM m
UNION ALL SELECT 'stddev', stddev_samp(sales), stddev_samp(quantity), stddev_samp(discount), stddev_samp(profit) FROM m
UNION ALL SELECT 'min', min(sales), min(quantity), min(discount), min(profit) FROM m
UNION ALL SELECT 'max', max(sales), max(quantity), max(discount), max(profit) FROM m
