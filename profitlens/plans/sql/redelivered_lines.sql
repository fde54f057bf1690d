SELECT row_id, count(*)::BIGINT AS copies, min(loaded_at) AS first_loaded_at
FROM order_lines GROUP BY row_id HAVING count(*) > 1
