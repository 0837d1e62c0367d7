-- Each buy and each sale covers a stretch of the position's shares; overlaps are the matches.
WITH running AS (
    SELECT *, row_number() OVER in_order AS place,
        sum(if(direction = 1, shares, 0)) OVER in_order AS bought,
        sum(if(direction = -1, shares, 0)) OVER in_order AS sold
    FROM (${buys_and_sales})
    WHERE shares > 0 AND isfinite(cost) AND cost > 0 AND ticker <> '' AND owner <> ''
    WINDOW in_order AS (
        PARTITION BY ticker, owner
        ORDER BY transaction_date, notification_date, direction DESC, id)),
covered AS (
    SELECT *,
        sold - greatest(0, max(sold - bought) OVER (PARTITION BY ticker, owner ORDER BY place))
            AS taken
    FROM running
    WHERE direction = -1),
sales AS (
    SELECT *, lag(taken, 1, 0) OVER (PARTITION BY ticker, owner ORDER BY place) AS taken_before
    FROM covered),
matches AS (
    SELECT ticker, owner, sum(n) AS matched, sum(n * sale_cost) AS proceeds,
        sum(n * buy_cost) AS cost_basis
    FROM (
        SELECT ticker, owner, s.cost AS sale_cost, b.cost AS buy_cost,
            least(s.taken, b.bought) - greatest(s.taken_before, b.bought - b.shares) AS n
        FROM sales s JOIN running b USING (ticker, owner)
        WHERE b.direction = 1)
    WHERE n > 0
    GROUP BY ALL)
SELECT ticker, owner, sold::BIGINT AS sold_shares, coalesce(matched, 0)::BIGINT AS matched_shares,
    (bought - coalesce(matched, 0))::BIGINT AS open_shares, coalesce(proceeds, 0) AS proceeds,
    coalesce(cost_basis, 0) AS cost_basis
FROM (SELECT ticker, owner, max(sold) AS sold, max(bought) AS bought FROM running GROUP BY ALL)
LEFT JOIN matches USING (ticker, owner)
WHERE sold > 0
