SELECT rank, ticker, total_value FROM (${daily_top_sell}) WHERE notification_day = '2024-06-24'
