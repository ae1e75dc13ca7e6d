-- uses: extract_linkedin_metrics, extract_linkedin_posts
SELECT run_date, account_id, feed, count(*) AS row_count,
    count(*) FILTER (impressions = 0) AS zero_rows, 5 * zero_rows > 3 * row_count AS corrupt,
    bool_or(corrupt) OVER (PARTITION BY run_date, account_id) AS discarded
FROM (
    SELECT run_date, account_id, 'metrics' AS feed, impressions FROM extract_linkedin_metrics
    UNION ALL
    SELECT run_date, account_id, 'posts', impressions FROM extract_linkedin_posts
)
GROUP BY run_date, account_id, feed
