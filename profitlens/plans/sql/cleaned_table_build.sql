{split},
cats AS (
    SELECT l.row_id, l.sales, l.quantity, l.discount, l.profit, l.order_date, l.ship_date,
        lower(regexp_replace(trim(l.ship_mode), ' +', ' ', 'g')) AS ship_mode,
        lower(regexp_replace(trim(l.segment), ' +', ' ', 'g')) AS segment,
        lower(regexp_replace(trim(l.market_region), ' +', ' ', 'g')) AS market_region
    FROM lines l JOIN clean USING (row_id)
)
SELECT row_id, sales, quantity, discount, profit,
    year(order_date)::INTEGER AS order_year,
    date_diff('day', order_date::DATE, ship_date::DATE)::INTEGER AS shipping_days,
    CASE WHEN ship_mode IS NULL THEN avg(profit) OVER () ELSE avg(profit) OVER (PARTITION BY ship_mode) END AS te_ship_mode,
    CASE WHEN segment IS NULL THEN avg(profit) OVER () ELSE avg(profit) OVER (PARTITION BY segment) END AS te_segment,
    CASE WHEN market_region IS NULL THEN avg(profit) OVER () ELSE avg(profit) OVER (PARTITION BY market_region) END AS te_region
FROM cats
