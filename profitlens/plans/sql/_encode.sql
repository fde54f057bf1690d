-- Shared prefix (not a query): hash split with normalized categories.
{split},
cats AS (
    SELECT s.row_id, s.split, s.profit,
        lower(regexp_replace(trim(l.ship_mode), ' +', ' ', 'g')) AS ship_mode,
        lower(regexp_replace(trim(l.segment), ' +', ' ', 'g')) AS segment,
        lower(regexp_replace(trim(l.market_region), ' +', ' ', 'g')) AS market_region
    FROM split s JOIN lines l USING (row_id)
),
enc AS (
    SELECT 'ship_mode' AS "column", ship_mode AS category, avg(profit) AS encoding, count(*)::BIGINT AS rows
    FROM cats WHERE split = 'train' AND ship_mode IS NOT NULL GROUP BY ship_mode
    UNION ALL SELECT 'segment', segment, avg(profit), count(*)::BIGINT
    FROM cats WHERE split = 'train' AND segment IS NOT NULL GROUP BY segment
    UNION ALL SELECT 'market_region', market_region, avg(profit), count(*)::BIGINT
    FROM cats WHERE split = 'train' AND market_region IS NOT NULL GROUP BY market_region
    UNION ALL SELECT c, NULL, avg(profit), count(*)::BIGINT
    FROM cats, (VALUES ('ship_mode'), ('segment'), ('market_region')) t(c) WHERE split = 'train' GROUP BY c
)
