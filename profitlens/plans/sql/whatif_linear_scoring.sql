{split},
{whatif},
scored AS (
    SELECT p.request_id,
        CASE WHEN p.sales IS NOT NULL AND p.quantity IS NOT NULL AND p.discount IS NOT NULL
             THEN c.b0 + c.b1 * p.sales + c.b2 * p.quantity + c.b3 * p.discount END AS prediction
    FROM parsed p, coef c
)
SELECT request_id, prediction,
    CASE WHEN prediction IS NOT NULL THEN '$' || format('{:,.2f}', prediction) END AS display,
    CASE WHEN prediction IS NULL THEN 'invalid input' END AS error
FROM scored
