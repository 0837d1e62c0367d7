WITH trades AS (${stored_trades})
SELECT * FROM (${digest_of_trades})
