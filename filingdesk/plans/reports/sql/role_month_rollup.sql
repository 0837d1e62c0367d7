SELECT filing_month, role_name, transaction_type, count(*) AS transaction_count,
    sum(value)::BIGINT AS total_value, count(DISTINCT owner) AS owner_count,
    count(DISTINCT ticker) AS ticker_count
FROM (
    SELECT *, date_trunc('month', notification_day)::DATE AS filing_month,
        trim(regexp_replace(lower(relationship), ' +', ' ', 'g'), ' ') AS role_name
    FROM (${stored_trades}))
GROUP BY CUBE (filing_month, role_name, transaction_type)
HAVING count(*) > 0
