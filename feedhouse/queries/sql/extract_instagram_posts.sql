-- uses: listed_posts
WITH items AS (
    SELECT run_date, account_id, row_no, unnest(data) AS item, generate_subscripts(data, 1) AS place
    FROM (SELECT *, json_extract(insights, '$.data[*]') AS data FROM listed_posts)
), latest AS (
    SELECT *, json_extract_string(item, '$.name') AS name,
        if(json_array_length(item, '$.values') > 0,
            json_extract_string(item, '$.values[0].value'),
            coalesce(json_extract_string(item, '$.value'), '0'))::DOUBLE AS value
    FROM items
    WHERE name IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY run_date, account_id, row_no, name)
), measures AS (
    SELECT run_date, account_id, row_no, map_from_entries(list((name, value))) AS n
    FROM latest GROUP BY run_date, account_id, row_no
)
SELECT run_date, account_id, row_no, platform_post_id,
    make_timestamp(epoch_us(
        try_strptime(json_extract_string(entry, '$.timestamp'), '%Y-%m-%dT%H:%M:%S%z')
    )) AS posted_at,
    coalesce(json_extract_string(entry, '$.caption'), '') AS post_text,
    coalesce(json_extract_string(entry, '$.permalink'), '') AS post_url,
    coalesce(json_extract_string(entry, '$.media_type'), 'IMAGE') AS post_type,
    coalesce(json_extract_string(entry, '$.like_count')::DOUBLE, 0) AS reactions,
    coalesce(json_extract_string(entry, '$.comments_count')::DOUBLE, 0) AS comments,
    n['views'] AS impressions, n['views'] AS views, n['total_interactions'] AS engagements,
    n['saved'] AS saves, n['shares'] AS shares, n['ig_reels_avg_watch_time'] AS avg_watch_time_ms,
    n['ig_reels_video_view_total_time'] AS watch_time_ms,
    if(impressions = 0, 0, engagements / impressions) AS engagement_rate
FROM listed_posts LEFT JOIN measures USING (run_date, account_id, row_no)
