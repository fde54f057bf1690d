SELECT DISTINCT row_id, profit FROM order_lines WHERE profit IS NOT NULL AND NOT isnan(profit)
