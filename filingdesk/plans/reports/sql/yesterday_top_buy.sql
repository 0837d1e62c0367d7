SELECT rank, ticker, total_value FROM (${daily_top_buy}) WHERE notification_day = '2024-06-24'
