SELECT DISTINCT notification_day, ticker FROM (${stored_trades}) WHERE transaction_type = 'Buy'
