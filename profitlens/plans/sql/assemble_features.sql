{split}
SELECT row_id, [sales, quantity, discount] AS features, profit AS label FROM clean
