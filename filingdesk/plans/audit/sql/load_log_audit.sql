WITH stored AS (${stored_trades}),
loads AS (SELECT * FROM load_log WHERE seq <> 0),
days AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT notification_day AS d FROM stored UNION SELECT updated_at FROM loads)),
counted AS (
    SELECT d AS notification_day,
        (SELECT count(*) FROM stored WHERE stored.notification_day = d) AS stored_rows,
        (SELECT count(*) FROM loads WHERE updated_at = d) AS log_entries
    FROM days)
SELECT *,
    CASE WHEN log_entries >= 2 THEN 'logged_twice'
         WHEN stored_rows > 0 THEN if(log_entries = 1, 'ok', 'unlogged')
         WHEN log_entries = 1 THEN 'logged_empty'
         WHEN isodow(notification_day) >= 6 THEN 'weekend'
         ELSE 'missing' END AS status,
    notification_day IN (SELECT updated_at FROM loads ORDER BY seq DESC, updated_at DESC LIMIT 1)
        AS is_marker
FROM counted
