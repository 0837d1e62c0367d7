WITH days AS (
    SELECT ticker, trade_day, sum(cost * shares) / sum(shares) AS price,
        sum(direction * shares)::BIGINT AS net_shares
    FROM (${buys_and_sales})
    WHERE shares > 0 AND isfinite(cost) AND cost > 0 AND ticker <> ''
    GROUP BY ALL)
SELECT d.*, l.trade_day AS later_day, l.price AS later_price, l.price / d.price AS price_ratio
FROM days d
LEFT JOIN days l ON l.ticker = d.ticker AND l.trade_day >= d.trade_day + 30
    AND l.trade_day <= d.trade_day + 60
QUALIFY row_number() OVER (PARTITION BY d.ticker, d.trade_day ORDER BY l.trade_day) = 1
