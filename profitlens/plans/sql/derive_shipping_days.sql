SELECT DISTINCT row_id, date_diff('day', order_date::DATE, ship_date::DATE)::INTEGER AS shipping_days
FROM order_lines
