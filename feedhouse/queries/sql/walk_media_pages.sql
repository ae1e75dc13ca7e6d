-- uses: settled_requests, connected_accounts
WITH RECURSIVE pages AS (
    SELECT run_date, object_id, page_url, response_id,
        coalesce(json_array_length(reply, '$.data'), 0)::INT AS post_count,
        json_extract_string(reply, '$.paging.next') AS next
    FROM settled_requests
    WHERE succeeded AND endpoint = 'media'
), expected AS (
    SELECT *, unnest((SELECT list(DISTINCT run_date) FROM api_responses)) AS run_date
    FROM connected_accounts
), walk AS (
    SELECT e.run_date, account_id, e.object_id, 1 AS page_no, response_id, post_count, next,
        []::VARCHAR[] AS followed
    FROM expected e
    LEFT JOIN pages p ON p.run_date = e.run_date AND p.object_id = e.object_id AND page_url IS NULL
    UNION ALL
    SELECT w.run_date, account_id, w.object_id, page_no + 1, p.response_id, p.post_count, p.next,
        list_append(followed, w.next)
    FROM walk w
    LEFT JOIN pages p ON p.run_date = w.run_date AND p.object_id = w.object_id AND page_url = w.next
    WHERE w.next IS NOT NULL AND NOT list_contains(followed, w.next)
)
SELECT run_date, account_id, page_no, response_id, post_count,
    bool_or(response_id IS NOT NULL AND next IS NULL) OVER (PARTITION BY run_date, account_id)
        AS listing_complete
FROM walk
