-- The staged trades with their times in UTC, their filing day, and whether the store takes them.
SELECT *, notification_date::DATE AS notification_day,
    coalesce(
        length(ticker) <= 20 AND length(owner) <= 2000 AND length(relationship) <= 2000
        AND length(transaction_type) <= 2000 AND length(url) <= 2000
        AND transaction_date IS NOT NULL AND notification_date IS NOT NULL AND cost IS NOT NULL
        AND shares IS NOT NULL AND value IS NOT NULL AND shares_total IS NOT NULL,
        false) AS is_valid
FROM (
    SELECT * REPLACE (
        timezone('UTC', transaction_date) AS transaction_date,
        timezone('UTC', notification_date) AS notification_date)
    FROM staged_trades)
