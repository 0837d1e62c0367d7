WITH fields AS (
    FROM (SELECT batch_id, COLUMNS(* EXCLUDE (batch_id))::VARCHAR FROM staged_trades)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (batch_id)))))
SELECT batch_id, column_name, if(content IS NULL, 'null', 'too_long') AS rule,
    count(*) AS bad_rows, max(length(content))::INT AS max_length
FROM fields
WHERE content IS NULL OR length(content) > if(column_name = 'ticker', 20, 2000)
GROUP BY ALL
