-- uses: export_records
SELECT run_date, account_id, row_no, day AS metric_date,
    n['Impressions'] AS impressions, n['Likes'] AS reactions, n['Engagements'] AS engagements,
    n['Bookmarks'] AS bookmarks, n['Shares'] AS times_sent, n['Reposts'] AS shares,
    n['Replies'] AS comments, n['New follows'] AS followers_gained, n['Unfollows'] AS unfollows,
    n['Profile visits'] AS profile_visits, n['Create Post'] AS posts_created,
    n['Video views'] AS video_views, n['Media views'] AS media_views, n['Views'] AS views,
    n['Watch Time (ms)'] AS watch_time_ms, n['Average Watch Time (ms)'] AS avg_watch_time_ms,
    n['Completion Rate'] AS completion_rate, n['Estimated Revenue'] AS estimated_revenue,
    if(impressions = 0, 0, engagements / impressions) AS engagement_rate
FROM export_records
WHERE feed = 'x_metrics' AND day IS NOT NULL
