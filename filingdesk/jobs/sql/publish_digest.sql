SELECT * FROM (${daily_digest})
