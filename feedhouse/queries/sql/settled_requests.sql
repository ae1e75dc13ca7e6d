-- The deciding attempt of every API request.
WITH counted AS (
    SELECT *, coalesce(
        http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{'), false
    ) AS succeeded
    FROM api_responses
    WHERE attempt BETWEEN 1 AND 3
    QUALIFY response_id = min(response_id) OVER (
        PARTITION BY run_date, endpoint, object_id, page_url, attempt)
)
SELECT *, if(succeeded, body, NULL)::JSON AS reply FROM counted
QUALIFY row_number() OVER (
    PARTITION BY run_date, endpoint, object_id, page_url
    ORDER BY succeeded DESC, if(succeeded, attempt, -attempt)
) = 1
