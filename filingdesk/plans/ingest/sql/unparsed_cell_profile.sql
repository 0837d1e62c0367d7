WITH checked AS (
    SELECT fetched_at::DATE AS fetch_day,
        unnest(['date', 'secDate', 'cost', 'shares', 'value', 'sharesTotal']) AS field,
        unnest([c[4], c[10], c[6], c[7], c[8], c[9]]) AS cell,
        unnest([transaction_date IS NULL, notification_date IS NULL, cost IS NULL,
                shares IS NULL, value IS NULL, shares_total IS NULL]) AS failed
    FROM (${listing_cells})
    WHERE row_index <> 0),
counted AS (SELECT *, count(*) OVER (PARTITION BY fetch_day, field, cell) AS n FROM checked)
SELECT fetch_day, field, count(*) AS checked_cells, count(*) FILTER (failed) AS failed_cells,
    count(DISTINCT cell) FILTER (failed) AS distinct_failures,
    first(cell ORDER BY n DESC, cell) FILTER (failed) AS top_failure,
    coalesce(max(n) FILTER (failed), 0) AS top_failure_cells
FROM counted
GROUP BY ALL
