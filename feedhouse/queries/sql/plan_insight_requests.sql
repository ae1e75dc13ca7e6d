-- uses: listed_posts
SELECT run_date, account_id, platform_post_id,
    json_extract_string(entry, '$.media_product_type') IS NOT DISTINCT FROM 'REELS' AS is_reel,
    if(is_reel,
        'reach,saved,shares,total_interactions,views,'
            || 'ig_reels_avg_watch_time,ig_reels_video_view_total_time',
        'reach,total_interactions,saved,views') AS metrics,
    insights IS NOT NULL AS answered
FROM listed_posts
WHERE platform_post_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY run_date, account_id, platform_post_id)
