{lines}
SELECT count(*)::BIGINT AS n,
    CASE WHEN count(*) < 2 OR var_pop(sales) = 0 OR var_pop(profit) = 0 THEN NULL
         ELSE corr(sales, profit) END AS corr
FROM m WHERE sales IS NOT NULL AND profit IS NOT NULL
