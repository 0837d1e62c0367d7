WITH tested AS (
    SELECT id, ticker, value,
        NOT isfinite(cost) OR cost < 0 AS bad_cost,
        shares <= 0 AS bad_shares,
        value < 0 AS negative_value,
        shares_total < 0 AS negative_holding,
        isfinite(cost) AND abs(value - cost * shares) > 1 + abs(value::DOUBLE) / 100
            AS value_mismatch,
        notification_date < transaction_date AS filed_before_trade,
        ticker = '' AS empty_ticker, owner = '' AS empty_owner, url = '' AS empty_url
    FROM insider_trades)
SELECT id, finding, ticker, value
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (id, ticker, value)) INTO NAME finding VALUE applies)
WHERE applies
