-- uses: export_records
SELECT run_date, account_id, row_no, t['Post id'] AS platform_post_id, day AS posted_at,
    t['Post text'] AS post_text, t['Post Link'] AS post_url,
    n['Impressions'] AS impressions, n['Likes'] AS reactions, n['Engagements'] AS engagements,
    n['Bookmarks'] AS bookmarks, n['Shares'] AS times_sent, n['New follows'] AS followers_gained,
    n['Replies'] AS comments, n['Reposts'] AS shares, n['Profile visits'] AS profile_visits,
    n['Detail Expands'] AS detail_expands, n['URL Clicks'] AS url_clicks,
    n['Hashtag Clicks'] AS hashtag_clicks, n['Permalink Clicks'] AS permalink_clicks,
    if(impressions = 0, 0, engagements / impressions) AS engagement_rate
FROM export_records
WHERE feed = 'x_posts' AND day IS NOT NULL
