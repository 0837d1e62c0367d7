WITH forms AS (
    SELECT ticker, count(*) AS transaction_count,
        url_encode(ticker).replace('%20', '+').replace('%2A', '*').replace('~', '%7E') AS encoded,
        replace(ticker, '&', '&amp;').replace('<', '&lt;').replace('>', '&gt;') AS shown
    FROM insider_trades
    GROUP BY ticker)
SELECT ticker, transaction_count,
    '<a href=''https://quotes.example/quote.ashx?t=' || encoded || '''>' || shown || '</a>' AS link,
    encoded <> ticker OR shown <> ticker AS needs_escaping
FROM forms
