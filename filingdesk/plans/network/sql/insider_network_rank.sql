WITH RECURSIVE pairs AS (${affiliations}),
edges AS (
    SELECT 'owner' AS node_kind, owner AS node, 'ticker' AS far_kind, ticker AS far FROM pairs
    UNION ALL
    SELECT 'ticker', ticker, 'owner', owner FROM pairs),
nodes AS (
    SELECT node_kind, node, count(*) AS degree, count(*) OVER () AS n
    FROM edges GROUP BY node_kind, node),
steps AS (
    SELECT node_kind, node, degree, 1 / n AS score, 0 AS step FROM nodes
    UNION ALL
    SELECT t.node_kind, t.node, t.degree, 0.15 / t.n + 0.85 * sum(s.score / s.degree), s.step + 1
    FROM steps s
    JOIN edges e ON e.node_kind = s.node_kind AND e.node = s.node
    JOIN nodes t ON t.node_kind = e.far_kind AND t.node = e.far
    WHERE s.step < 20
    GROUP BY t.node_kind, t.node, t.degree, t.n, s.step)
SELECT node_kind, node, degree, score FROM steps WHERE step = 20
