WITH trades AS (
    SELECT * REPLACE (
        translate(ticker, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS ticker)
    FROM (${stored_trades})
    WHERE id NOT IN (SELECT id FROM (${doubled_day_repair}))
        AND id NOT IN (SELECT id FROM (${trade_value_audit}) WHERE finding <> 'empty_url'))
SELECT id, notification_day, ticker, owner, canonical_owner, relationship, transaction_date,
    transaction_type, cost, shares, value, shares_total, notification_date, url
FROM trades JOIN (${canonical_owners}) USING (ticker, owner)
