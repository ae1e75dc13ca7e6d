WITH stored (target, old_hash, updated_at, new_hash) AS (
    SELECT 'metrics', row_hash, updated_at,
        md5(account_id || '|' || coalesce(strftime(metric_date, '%Y-%m-%d %H:%M:%S'), 'None'))
    FROM stored_metrics
    UNION ALL
    SELECT 'posts', row_hash, updated_at, md5(account_id || '|' || coalesce(post_text, 'None'))
    FROM stored_posts
)
SELECT target, old_hash, new_hash,
    CASE
        WHEN row_number() OVER (
            PARTITION BY target, new_hash ORDER BY updated_at DESC NULLS LAST, old_hash
        ) > 1 THEN 'dropped'
        WHEN old_hash = new_hash THEN 'unchanged'
        ELSE 'rekeyed'
    END AS outcome
FROM stored
