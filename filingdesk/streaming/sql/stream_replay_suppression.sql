WITH staged AS (${checked_staged_trades}),
judged AS (
    SELECT *,
        CASE WHEN notification_day NOT IN (SELECT updated_at FROM load_log WHERE seq <> 0)
             THEN first(batch_id) OVER (
                 PARTITION BY notification_day ORDER BY submitted_at, batch_id) END AS winner
    FROM staged JOIN staged_batches USING (batch_id)
    WHERE batch_id NOT IN (SELECT batch_id FROM staged WHERE NOT is_valid))
SELECT notification_day, winner AS batch_id,
    count(*) FILTER (judged.batch_id = winner) AS loaded_rows,
    sum(if(judged.batch_id = winner, value, 0))::BIGINT AS loaded_value,
    count(*) FILTER (judged.batch_id IS DISTINCT FROM winner) AS suppressed_rows
FROM judged
GROUP BY notification_day, winner
