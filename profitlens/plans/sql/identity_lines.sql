{split}
SELECT 'actual' AS span, min(actual) AS lo, max(actual) AS hi FROM pred
UNION ALL SELECT 'both', least(min(actual), min(prediction)), greatest(max(actual), max(prediction)) FROM pred
