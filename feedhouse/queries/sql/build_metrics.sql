-- uses: extract_x_metrics, extract_instagram_metrics, detect_corrupt_exports
WITH days AS (
    SELECT run_date, account_id, metric_date, bookmarks, clicks, comments, engagement_rate,
        engagements, followers_gained, NULL::DOUBLE AS followers_total, impressions, reactions,
        shares, unfollows
    FROM (
        SELECT * FROM extract_x_metrics
        UNION ALL BY NAME SELECT * FROM extract_linkedin_metrics
        UNION ALL BY NAME SELECT * FROM extract_instagram_metrics
    )
    ANTI JOIN (SELECT * FROM detect_corrupt_exports WHERE discarded) USING (run_date, account_id)
    WHERE run_date IN (SELECT run_date FROM export_files)
    QUALIFY row_number() OVER (PARTITION BY run_date, account_id, metric_date ORDER BY row_no) = 1
)
SELECT md5(account_id || '|' || strftime(metric_date, '%Y-%m-%d %H:%M:%S')) AS row_hash,
    account_id, metric_date,
    try_cast(floor(COLUMNS(['bookmarks', 'clicks', 'comments'])) AS BIGINT),
    if(isfinite(engagement_rate), engagement_rate, NULL) AS engagement_rate,
    try_cast(floor(COLUMNS([
        'engagements', 'followers_gained', 'followers_total', 'impressions', 'reactions', 'shares',
        'unfollows'
    ])) AS BIGINT),
    run_date::TIMESTAMP AS updated_at
FROM days
