WITH {whatif}
SELECT request_id, sales, quantity, discount,
    sales IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL AS valid
FROM parsed
