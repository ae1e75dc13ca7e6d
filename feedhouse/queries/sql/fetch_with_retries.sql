-- uses: settled_requests
SELECT response_id, run_date, endpoint, object_id,
    regexp_replace(page_url, 'access_token=[^&"\s\pZ]*', 'access_token=REDACTED', 'g') AS page_url,
    attempt AS attempts, http_status, succeeded, attempt * (attempt - 1) AS backoff_seconds,
    regexp_replace(
        if(succeeded, NULL, body), 'access_token=[^&"\s\pZ]*', 'access_token=REDACTED', 'g'
    ) AS error_body
FROM settled_requests
