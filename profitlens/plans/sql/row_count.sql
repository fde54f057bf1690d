SELECT
    (SELECT count(*) FROM order_lines)::BIGINT AS raw_rows,
    (SELECT count(DISTINCT row_id) FROM order_lines)::BIGINT AS distinct_lines,
    (SELECT count(DISTINCT row_id) FROM order_lines
     WHERE sales IS NOT NULL AND NOT isnan(sales) AND quantity IS NOT NULL
       AND discount IS NOT NULL AND NOT isnan(discount)
       AND profit IS NOT NULL AND NOT isnan(profit))::BIGINT AS complete_lines
