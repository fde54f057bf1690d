-- Shared prefix (not a query): one row per row_id with the measures as
-- doubles and NaN read as missing.
WITH lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at) = 1
),
m AS (
    SELECT row_id,
        CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales,
        quantity::DOUBLE AS quantity,
        CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount,
        CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit
    FROM lines
)
