SELECT *, CASE transaction_type WHEN 'Buy' THEN 1 ELSE -1 END AS direction
FROM (${stored_trades})
WHERE transaction_type IN ('Buy', 'Sale')
