SELECT notification_day, report, transaction_type, relationship, ticker, rank, transaction_count,
    total_value
FROM (
    SELECT *, 'type_totals' AS report FROM (${daily_type_totals})
    UNION ALL BY NAME SELECT *, 'relationship_totals' AS report FROM (${daily_relationship_totals})
    UNION ALL BY NAME SELECT *, 'top_buy' AS report FROM (${daily_top_buy})
    UNION ALL BY NAME SELECT *, 'top_sell' AS report FROM (${daily_top_sell})
    UNION ALL BY NAME SELECT *, 'buy_tickers' AS report FROM (${buy_tickers})
    UNION ALL BY NAME SELECT *, 'sale_tickers' AS report FROM (${sale_tickers}))
WHERE notification_day = '2024-06-24'
