SELECT ticker, owner, count(*) AS transaction_count
FROM insider_trades
WHERE ticker <> '' AND owner <> ''
GROUP BY ALL
