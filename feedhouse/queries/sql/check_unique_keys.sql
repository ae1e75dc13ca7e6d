WITH groups (table_name, key_scope, first_member, row_count) AS (
    SELECT 'social_accounts', 'all', min(account_id)::VARCHAR, count(*) FROM social_accounts
    GROUP BY brand_id, lower(strip_accents(rtrim(channel, ' ')))
    UNION ALL
    SELECT 'label_options', label_kind, min(label_id)::VARCHAR, count(*) FROM label_options
    WHERE label_kind <> 'strategy_pillar' OR brand_id IS NOT NULL
    GROUP BY label_kind, if(label_kind = 'strategy_pillar', brand_id, NULL),
        lower(strip_accents(rtrim(label_name, ' ')))
    UNION ALL
    SELECT 'stored_metrics', 'all', min(row_hash), count(metric_date) FROM stored_metrics
    GROUP BY account_id, metric_date
    UNION ALL
    SELECT 'stored_posts', 'all', min(row_hash), count(post_text) FROM stored_posts
    GROUP BY account_id, post_text
    UNION ALL
    SELECT 'post_feed', 'all', min(post_id)::VARCHAR, count(post_text) FROM post_feed
    WHERE account_id IS NOT NULL
    GROUP BY account_id, post_text
)
SELECT * FROM groups WHERE row_count > 1
