SELECT * FROM order_lines
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at) = 1
