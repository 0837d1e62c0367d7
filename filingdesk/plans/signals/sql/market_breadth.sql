WITH days AS (
    SELECT notification_day, count(*) FILTER (net_value > 0) AS net_bought,
        count(*) FILTER (net_value < 0) AS net_sold, count(*) FILTER (net_value = 0) AS flat,
        coalesce(sum(buy_value), 0)::BIGINT AS buy_value,
        coalesce(sum(sale_value), 0)::BIGINT AS sale_value
    FROM (${daily_ticker_net})
    GROUP BY ALL)
SELECT *,
    CASE WHEN sum(buy_value) OVER recent > 0
         THEN sum(sale_value) OVER recent / sum(buy_value) OVER recent END AS sale_buy_ratio_30d
FROM days
WINDOW recent AS (ORDER BY notification_day RANGE INTERVAL 29 DAYS PRECEDING)
