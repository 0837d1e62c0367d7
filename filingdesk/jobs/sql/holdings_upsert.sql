WITH reports AS (
    SELECT *, true AS is_stored FROM (${stored_trades})
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM (${checked_staged_trades}) WHERE is_valid)
SELECT ticker, owner, shares_total, transaction_date, notification_date,
    CASE WHEN is_stored THEN 'unchanged'
         WHEN bool_or(is_stored) OVER (PARTITION BY ticker, owner) THEN 'updated'
         ELSE 'inserted' END AS action
FROM reports
QUALIFY row_number() OVER (
    PARTITION BY ticker, owner
    ORDER BY transaction_date DESC, notification_date DESC, shares_total, is_stored DESC) = 1
