-- uses: export_rows, linkedin_daily_headers
WITH found AS (
    SELECT run_date, account_id, feed, unnest(cells) AS header
    FROM export_rows WHERE feed = 'linkedin_metrics' AND row_no = 0
), expected AS (
    SELECT run_date, account_id, 'linkedin_metrics' AS feed, header
    FROM route_exports, linkedin_daily_headers WHERE chosen AND channel = 'LinkedIn'
)
SELECT *, 'missing' AS problem FROM (SELECT * FROM expected EXCEPT SELECT * FROM found)
UNION ALL
SELECT *, 'unknown' FROM (SELECT * FROM found EXCEPT SELECT * FROM expected)
WHERE header ILIKE '%total%'
