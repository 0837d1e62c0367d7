WITH trades AS (
    SELECT * FROM (${buys_and_sales})
    WHERE isfinite(cost) AND cost > 0 AND ticker <> '' AND owner <> '')
SELECT s.id, s.ticker, s.owner, s.trade_day, s.cost AS sale_cost,
    min(b.cost) AS cheapest_buy_cost, count(*) AS nearby_buys
FROM trades s
JOIN trades b USING (ticker, owner)
WHERE s.transaction_type = 'Sale' AND b.transaction_type = 'Buy'
    AND abs(s.trade_day - b.trade_day) <= 182
GROUP BY ALL
HAVING sale_cost > min(b.cost)
