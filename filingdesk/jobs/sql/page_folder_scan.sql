SELECT snapshot_id, feed, timezone('UTC', fetched_at) AS fetched_at, strlen(html) AS html_bytes,
    sha256(html) AS html_sha256
FROM page_snapshots
WHERE html <> ''
