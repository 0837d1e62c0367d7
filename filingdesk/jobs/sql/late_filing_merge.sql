WITH per_batch AS (
    SELECT * EXCLUDE (is_valid, notification_day), count(*) AS n
    FROM (${checked_staged_trades})
    WHERE is_valid
    GROUP BY ALL),
wanted AS (SELECT * EXCLUDE (batch_id, n), max(n) AS wanted FROM per_batch GROUP BY ALL),
stored AS (
    SELECT * EXCLUDE (id, notification_day, trade_day), count(*) AS held
    FROM (${stored_trades}) GROUP BY ALL)
SELECT * EXCLUDE (wanted, held), coalesce(held, 0) AS stored_before,
    wanted - coalesce(held, 0) AS inserted
FROM wanted NATURAL LEFT JOIN stored
WHERE wanted > coalesce(held, 0)
