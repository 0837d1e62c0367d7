WITH numbered AS (
    SELECT *, count(*) OVER same AS copies_before, row_number() OVER (same ORDER BY id) AS place
    FROM (${stored_trades})
    WINDOW same AS (
        PARTITION BY ticker, owner, relationship, transaction_date, transaction_type, cost, shares,
            value, shares_total, notification_date, url))
SELECT id, notification_day, ticker, value, copies_before
FROM numbered
WHERE place > copies_before / 2
    AND notification_day NOT IN (SELECT notification_day FROM numbered WHERE copies_before % 2 = 1)
