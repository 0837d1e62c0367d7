-- Every listing row with its cells read, under both the strict and the lenient rules.
WITH trimmed AS (
    SELECT listing_id, feed, timezone('UTC', fetched_at) AS fetched_at, row_index,
        [regexp_replace(coalesce(CASE i WHEN 11 THEN href ELSE cells[i] END, ''),
                        '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z', '', 'g')
         FOR i IN range(1, 12)] AS c
    FROM listing_rows),
parts AS (
    SELECT *,
        ['jan', 'feb', 'mar', 'apr', 'may', 'jun',
         'jul', 'aug', 'sep', 'oct', 'nov', 'dec'] AS month_names,
        regexp_extract(c[4], '^([A-Za-z]{3}) +(\d{1,2}) +''(\d{2})\z', ['m', 'd', 'y']) AS traded,
        regexp_extract(c[10], '^([A-Za-z]{3}) +(\d{1,2}) +(\d{1,2}):(\d{2}) +(AM|PM)\z',
                       ['m', 'd', 'h', 'mi', 'half']) AS filed,
        [CASE WHEN regexp_full_match(t, '(?i)[+-]?inf(inity)?|nan')
                OR (regexp_full_match(t, '(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
                    AND isfinite(try_cast(t AS DOUBLE)))
              THEN try_cast(t AS DOUBLE)
              WHEN regexp_full_match(t, '(?i)[+-]?0x([\da-f]+\.?[\da-f]*|\.[\da-f]+)p[+-]?\d+')
              THEN if(t[1] = '-', -1, 1)
                * try_cast('0x' || replace(regexp_extract(t, '(?i)x(.*)p', 1), '.', '') AS BIGINT)
                * nullif(pow(2, try_cast(regexp_extract(t, '(?i)p(.*)', 1) AS INT)
                                - 4 * length(regexp_extract(t, '(?i)\.(.*)p', 1))), 'inf')
         END FOR t IN [c[6], replace(c[6], ',', '')]] AS costs,
        [try_cast(nullif(regexp_extract(replace(t, ',', ''), '^[+-]?\d+\z'), '') AS BIGINT)
         FOR t IN c[7:9]] AS numbers
    FROM trimmed),
numbered AS (
    SELECT *,
        try_cast(traded.y AS INT) AS trade_year,
        list_position(month_names, lower(filed.m)) AS filed_month,
        try_cast(filed.d AS INT) AS filed_day,
        CASE WHEN try_cast(filed.h AS INT) <= 12 AND try_cast(filed.mi AS INT) < 60
             THEN to_hours(try_cast(filed.h AS INT) % 12 + if(filed.half = 'PM', 12, 0))
                + to_minutes(try_cast(filed.mi AS INT)) END AS filed_time
    FROM parts)
SELECT listing_id, feed, fetched_at, row_index, c,
    c[1] AS ticker, c[2] AS owner, c[3] AS relationship,
    try_cast((trade_year + if(trade_year >= 69, 1900, 2000)) || '-'
             || list_position(month_names, lower(traded.m)) || '-' || traded.d AS DATE)::TIMESTAMP
        AS transaction_date,
    if(c[5] IN ('Buy', 'Sale'), c[5], '') AS transaction_type,
    costs[1] AS cost, numbers[1] AS shares, numbers[2] AS value, numbers[3] AS shares_total,
    try_cast(year(fetched_at) || '-' || filed_month || '-' || filed_day AS DATE) + filed_time
        AS notification_date,
    c[11] AS url,
    costs[2] AS lenient_cost,
    try_cast((year(fetched_at)
              - ([filed_month, filed_day] > [month(fetched_at), day(fetched_at)])::INT)
             || '-' || filed_month || '-' || filed_day AS DATE) + filed_time AS lenient_filed_at
FROM numbered
