SELECT notification_day, kind, text FROM (${daily_digest}) WHERE seq > 1
