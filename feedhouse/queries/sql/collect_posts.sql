-- uses: extract_x_posts, extract_instagram_posts, detect_corrupt_exports
SELECT run_date, row_no, md5(account_id || '|' || coalesce(post_text, 'None')) AS row_hash,
    account_id, post_text, post_url, posted_at,
    try_cast(floor(COLUMNS(['impressions', 'views', 'clicks'])) AS BIGINT), click_through_rate,
    try_cast(floor(COLUMNS(['reactions', 'comments', 'shares', 'followers_gained'])) AS BIGINT),
    if(isfinite(engagement_rate), engagement_rate, NULL) AS engagement_rate,
    try_cast(floor(COLUMNS('engagements|bookmarks|_visits|_expands|_clicks')) AS BIGINT)
FROM (
    SELECT run_date, row_no, account_id, post_text, post_url, posted_at, impressions, views, clicks,
        click_through_rate, reactions, comments, shares, followers_gained, engagement_rate,
        engagements, bookmarks, profile_visits, detail_expands, url_clicks, hashtag_clicks,
        permalink_clicks
    FROM (
        SELECT * FROM extract_x_posts
        UNION ALL BY NAME SELECT * FROM extract_linkedin_posts
        UNION ALL BY NAME SELECT * FROM extract_instagram_posts
    )
)
ANTI JOIN (SELECT * FROM detect_corrupt_exports WHERE discarded) USING (run_date, account_id)
WHERE run_date IN (SELECT run_date FROM export_files)
