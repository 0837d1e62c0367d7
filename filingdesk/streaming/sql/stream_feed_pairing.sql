SELECT timezone('UTC', fetched_at) AS fetched_at,
    count(*) FILTER (feed = 'buy') AS buy_pages,
    count(*) FILTER (feed = 'sale') AS sale_pages,
    count(*) FILTER (feed NOT IN ('buy', 'sale')) AS other_pages,
    count(*) FILTER (feed IN ('buy', 'sale') AND html IS NULL) AS failed_pages,
    CASE WHEN buy_pages = 0 THEN 'missing_buy' WHEN sale_pages = 0 THEN 'missing_sale'
         WHEN failed_pages > 0 THEN 'failed_page' ELSE 'complete' END AS status
FROM page_snapshots
GROUP BY page_snapshots.fetched_at
