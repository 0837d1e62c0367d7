WITH RECURSIVE queue AS (
    SELECT batch_id, report_day, row_number() OVER (ORDER BY submitted_at, batch_id) AS place,
        count(is_valid) AS batch_rows, bool_and(is_valid) AS is_valid,
        list(DISTINCT notification_day) AS filing_days
    FROM (${dated_batches}) LEFT JOIN (${checked_staged_trades}) USING (batch_id)
    GROUP BY batch_id, report_day, submitted_at),
states (place, batch_id, status, batch_rows, marker_after, store_rows) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, NULL::BIGINT,
        (SELECT updated_at FROM load_log ORDER BY seq DESC, updated_at DESC LIMIT 1),
        (SELECT count(*) FROM insider_trades)
    UNION ALL
    SELECT place, batch_id, verdict, batch_rows, if(verdict = 'loaded', report_day, marker_after),
        store_rows + if(verdict = 'loaded', batch_rows, 0)
    FROM (
        SELECT q.*, s.marker_after, s.store_rows,
            CASE WHEN q.batch_rows = 0 THEN 'empty'
                 WHEN list_contains(q.filing_days, s.marker_after) THEN 'already_loaded'
                 WHEN NOT q.is_valid THEN 'invalid'
                 ELSE 'loaded' END AS verdict
        FROM states s JOIN queue q ON q.place = s.place + 1))
SELECT * EXCLUDE (place) FROM states WHERE place > 0
