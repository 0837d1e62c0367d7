-- The most used spelling for each ticker and owner of a relation called "trades".
WITH RECURSIVE spellings AS (
    SELECT ticker, owner, count(*) AS uses,
        trim(regexp_replace(translate(lower(owner), '.,', ''), '[\t-\r\x85\pZ]+', ' ', 'g')) AS form
    FROM trades
    GROUP BY ticker, owner),
-- Two forms are one edit apart if they agree without one character of either or both.
variants AS (
    SELECT ticker, owner, gap, left(form, greatest(gap - 1, 0)) || form[gap + 1:] AS variant
    FROM spellings, generate_series(0, length(form)) AS gaps (gap)),
alike AS (
    SELECT DISTINCT ticker, a.owner, b.owner AS other
    FROM variants a JOIN variants b USING (ticker, variant)
    WHERE a.gap = b.gap OR a.gap = 0 OR b.gap = 0),
reach (ticker, owner, other) AS (
    SELECT ticker, owner, owner FROM spellings
    UNION
    SELECT r.ticker, r.owner, a.other
    FROM reach r JOIN alike a ON a.ticker = r.ticker AND a.owner = r.other)
SELECT r.ticker, r.owner, first(s.owner ORDER BY uses DESC, s.owner) AS canonical_owner
FROM reach r JOIN spellings s ON s.ticker = r.ticker AND s.owner = r.other
GROUP BY ALL
