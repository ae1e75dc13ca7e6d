-- uses: account_replies
WITH entries AS (
    SELECT *, unnest(data) AS entry, generate_subscripts(data, 1) AS entry_no
    FROM (SELECT *, json_extract(reply, '$.data[*]') AS data FROM account_replies)
), listed AS (
    SELECT *, coalesce(json_type(entry, '$.total_value') = 'OBJECT', false) AS is_total,
        if(is_total, [json_extract(entry, '$.total_value')], json_extract(entry, '$.values[*]'))
            AS points
    FROM entries
), points AS (
    SELECT *, unnest(points) AS point, generate_subscripts(points, 1) AS point_no FROM listed
), dated AS (
    SELECT run_date, account_id, json_extract_string(entry, '$.name') AS name,
        try_strptime(coalesce(
            json_extract_string(point, '$.end_time'), if(is_total, run_date::VARCHAR, NULL)
        )[:10], '%Y-%m-%d') AS metric_date,
        CASE
            WHEN is_total AND NOT json_exists(point, '$.value') THEN 0
            WHEN json_type(point, '$.value') = 'OBJECT' THEN coalesce(
                list_sum(try_cast(json_extract_string(point, '$.value.*') AS DOUBLE[])), 0)
            ELSE try_cast(json_extract_string(point, '$.value') AS DOUBLE)
        END AS value
    FROM points
    QUALIFY row_number() OVER (
        PARTITION BY run_date, account_id, metric_date, name
        ORDER BY endpoint = 'account_totals' DESC, entry_no DESC, point_no DESC
    ) = 1
)
SELECT run_date, account_id, metric_date,
    max(value) FILTER (name = 'follower_count') AS followers_gained,
    max(value) FILTER (name = 'accounts_engaged') AS accounts_engaged,
    max(value) FILTER (name = 'total_interactions') AS engagements,
    max(value) FILTER (name = 'views') AS impressions,
    if(impressions = 0, 0, engagements / impressions) AS engagement_rate
FROM dated
WHERE metric_date IS NOT NULL
GROUP BY run_date, account_id, metric_date
