-- The entries of the complete listings, each with the reply to its lookup, if any.
-- uses: walk_media_pages
WITH entries AS (
    SELECT run_date, account_id, page_no, unnest(data) AS entry,
        generate_subscripts(data, 1) AS entry_no
    FROM (
        SELECT w.*, json_extract(reply, '$.data[*]') AS data
        FROM walk_media_pages w JOIN settled_requests USING (response_id)
        WHERE listing_complete
    )
)
SELECT e.run_date, account_id, entry, json_extract_string(entry, '$.id') AS platform_post_id,
    row_number() OVER (PARTITION BY e.run_date, account_id ORDER BY page_no, entry_no)::INT
        AS row_no,
    reply AS insights
FROM entries e
LEFT JOIN settled_requests r
    ON r.run_date = e.run_date AND object_id = json_extract_string(entry, '$.id')
    AND endpoint = 'post_insights' AND page_url IS NULL
