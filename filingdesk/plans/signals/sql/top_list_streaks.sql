WITH lists AS (
    SELECT *, dense_rank() OVER (ORDER BY notification_day) AS day_number
    FROM (
        SELECT 'top_buy' AS kind, * FROM (${daily_top_buy})
        UNION ALL
        SELECT 'top_sell', * FROM (${daily_top_sell}))),
starts AS (
    SELECT * FROM lists l
    WHERE NOT EXISTS (
        FROM lists p
        WHERE p.kind = l.kind AND p.ticker = l.ticker AND p.day_number = l.day_number - 1))
SELECT l.kind, l.ticker, s.notification_day AS first_day, max(l.notification_day) AS last_day,
    count(*) AS report_days, min(l.rank) AS best_rank, sum(l.total_value)::BIGINT AS net_value
FROM lists l
ASOF JOIN starts s ON l.kind = s.kind AND l.ticker = s.ticker AND l.day_number >= s.day_number
GROUP BY ALL
HAVING count(*) >= 2
