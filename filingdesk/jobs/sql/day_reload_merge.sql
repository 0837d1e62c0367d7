WITH staged AS (${checked_staged_trades}),
winners AS (
    SELECT report_day AS notification_day, batch_id, count(*) AS n, sum(value) AS total
    FROM staged JOIN (${dated_batches}) USING (batch_id)
    WHERE staged.notification_day = report_day
        AND batch_id NOT IN (SELECT batch_id FROM staged WHERE NOT is_valid)
    GROUP BY report_day, batch_id, submitted_at
    QUALIFY row_number() OVER (
        PARTITION BY report_day ORDER BY submitted_at DESC, batch_id DESC) = 1),
stored AS (
    SELECT notification_day, count(*) AS n, sum(value) AS total
    FROM (${stored_trades}) GROUP BY ALL)
SELECT notification_day,
    CASE WHEN batch_id IS NULL THEN 'kept' WHEN s.n IS NULL THEN 'inserted' ELSE 'replaced' END
        AS action,
    batch_id, coalesce(s.n, 0) AS rows_before, coalesce(w.n, s.n) AS rows_after,
    coalesce(w.total, s.total)::BIGINT AS total_value
FROM stored s FULL JOIN winners w USING (notification_day)
