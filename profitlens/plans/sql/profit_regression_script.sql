{split},
e AS (SELECT avg(pow(actual - prediction, 2)) AS mse, var_pop(actual) AS v FROM pred)
SELECT 'MSE' AS Metric, mse AS Value FROM e
UNION ALL SELECT 'RMSE', sqrt(mse) FROM e
UNION ALL SELECT 'R2', CASE WHEN v > 0 THEN 1 - mse / v END FROM e
