SELECT DISTINCT row_id, year(order_date)::INTEGER AS order_year FROM order_lines
