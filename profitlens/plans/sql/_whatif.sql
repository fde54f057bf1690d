-- Shared prefix (not a query): what-if texts trimmed and parsed strictly.
trimmed AS (
    SELECT request_id,
        regexp_replace(sales_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS s,
        regexp_replace(quantity_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS q,
        regexp_replace(discount_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS d
    FROM whatif_requests
),
cast_ AS (
    SELECT request_id,
        CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS DOUBLE) END AS s,
        CASE WHEN regexp_full_match(q, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(q AS DOUBLE) END AS q,
        CASE WHEN regexp_full_match(d, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(d AS DOUBLE) END AS d
    FROM trimmed
),
parsed AS (
    SELECT request_id,
        CASE WHEN isfinite(s) THEN s END AS sales,
        CASE WHEN isfinite(q) THEN q END AS quantity,
        CASE WHEN isfinite(d) THEN d END AS discount
    FROM cast_
)
