WITH used (table_name, column_name, id_value) AS (
    SELECT 'social_accounts', 'brand_id', brand_id FROM social_accounts
    UNION ALL SELECT 'label_options', 'brand_id', brand_id FROM label_options
    UNION ALL SELECT 'stored_metrics', 'account_id', account_id FROM stored_metrics
    UNION ALL SELECT 'post_feed', 'account_id', account_id FROM post_feed
    UNION ALL
    SELECT 'stored_posts',
        unnest(['account_id', 'format_id', 'content_pillar_id', 'strategy_pillar_id']),
        unnest([account_id, format_id, content_pillar_id, strategy_pillar_id])
    FROM stored_posts
), parents (column_name, id_value) AS (
    SELECT 'brand_id', brand_id FROM brands
    UNION ALL SELECT 'account_id', account_id FROM social_accounts
    UNION ALL SELECT label_kind || '_id', label_id FROM label_options
)
SELECT table_name, column_name, id_value, 'no_parent' AS problem, count(*) AS row_count
FROM used ANTI JOIN parents USING (column_name, id_value)
WHERE id_value IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'stored_posts', 'strategy_pillar_id', label_id, 'other_brand', count(*)
FROM stored_posts
JOIN social_accounts a USING (account_id)
JOIN label_options o ON label_kind = 'strategy_pillar' AND label_id = strategy_pillar_id
WHERE o.brand_id IS DISTINCT FROM a.brand_id
GROUP BY label_id
