WITH counted (rule, checked_rows, violations) AS (
    SELECT 'post_feed.account_id.not_null', count(*), count_if(account_id IS NULL) FROM post_feed
    UNION ALL
    SELECT 'post_feed.updated_at.not_null', count(*), count_if(updated_at IS NULL) FROM post_feed
    UNION ALL
    SELECT 'post_feed.post_url.max_chars', count(*), count_if(length(post_url) > 100) FROM post_feed
    UNION ALL
    SELECT 'post_feed.post_text.max_bytes', count(*), count_if(strlen(post_text) > 65535)
    FROM post_feed
    UNION ALL
    SELECT 'legacy_posts.post_url.max_chars', count(*), count_if(length(post_url) > 100)
    FROM legacy_posts
    UNION ALL
    SELECT 'legacy_posts.post_text.max_bytes', count(*), count_if(strlen(post_text) > 65535)
    FROM legacy_posts
    UNION ALL
    SELECT 'legacy_terms.term.max_chars', count(*), count_if(length(term) > 300) FROM legacy_terms
    UNION ALL
    SELECT 'brands.brand_name.max_chars', count(*), count_if(length(brand_name) > 20) FROM brands
    UNION ALL
    SELECT 'social_accounts.channel.max_chars', count(*), count_if(length(channel) > 20)
    FROM social_accounts
    UNION ALL
    SELECT 'social_accounts.channel.not_empty', count(*), count_if(trim(channel, ' ') = '')
    FROM social_accounts
    UNION ALL
    SELECT 'label_options.label_name.not_empty', count(*), count_if(trim(label_name, ' ') = '')
    FROM label_options
    UNION ALL
    SELECT 'label_options.brand_id.not_null', count(*),
        count_if(label_kind = 'strategy_pillar' AND brand_id IS NULL)
    FROM label_options
    UNION ALL
    SELECT 'label_options.label_name.max_chars', count(*), count_if(length(label_name)
        > CASE label_kind WHEN 'format' THEN 32 WHEN 'content_pillar' THEN 20 ELSE 50 END)
    FROM label_options
)
SELECT split_part(rule, '.', 1) AS table_name, split_part(rule, '.', 2) AS column_name,
    split_part(rule, '.', 3) AS rule_name, checked_rows,
    coalesce(violations, 0)::BIGINT AS violations
FROM counted
