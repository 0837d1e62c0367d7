WITH staged AS (
    SELECT * EXCLUDE (is_valid) FROM (${checked_staged_trades})
    WHERE is_valid AND url <> '' AND url IN (SELECT url FROM insider_trades)),
stored AS (
    SELECT batch_id, t.* EXCLUDE (id, trade_day)
    FROM (${stored_trades}) t JOIN (SELECT DISTINCT batch_id, url FROM staged) USING (url)),
sides AS (
    SELECT 'staged' AS side, * FROM staged
    UNION ALL SELECT 'stored', * FROM stored
    UNION ALL SELECT 'only_staged', * FROM (FROM staged EXCEPT ALL FROM stored)
    UNION ALL SELECT 'only_stored', * FROM (FROM stored EXCEPT ALL FROM staged))
SELECT batch_id, url, count(*) FILTER (side = 'staged') AS staged_rows,
    count(*) FILTER (side = 'stored') AS stored_rows,
    count(*) FILTER (side = 'only_staged') AS only_staged,
    count(*) FILTER (side = 'only_stored') AS only_stored,
    (sum(value) FILTER (side = 'staged') - sum(value) FILTER (side = 'stored'))::BIGINT
        AS value_change
FROM sides
GROUP BY ALL
HAVING only_staged + only_stored > 0
