-- rank() - 1 customers are strictly smaller.
{lines},
customers AS (
    SELECT customer_code, max(order_date)::DATE AS last_order, count(DISTINCT order_code) AS orders,
        coalesce(sum(m.profit), 0) AS profit
    FROM lines JOIN m USING (row_id) GROUP BY customer_code
)
SELECT customer_code, last_order, orders, profit,
    (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY profit) - 1) // count(*) OVER ())::INT AS profit_score
FROM customers
