-- uses: account_labels
WITH totals AS (
    SELECT brand_id, label_kind, label_id, label_name, count(*) AS post_count,
        (sum(impressions) FILTER (p.engagements IS NOT NULL))::BIGINT AS impressions,
        (sum(engagements) FILTER (p.impressions IS NOT NULL))::BIGINT AS engagements
    FROM stored_posts p
    JOIN social_accounts USING (account_id)
    JOIN account_labels USING (account_id)
    WHERE label_id = CASE label_kind
        WHEN 'format' THEN format_id
        WHEN 'content_pillar' THEN content_pillar_id
        ELSE strategy_pillar_id
    END
    GROUP BY brand_id, label_kind, label_id, label_name
)
SELECT *, if(impressions = 0, 0, engagements / impressions) AS engagement_rate,
    row_number() OVER (
        PARTITION BY brand_id, label_kind ORDER BY engagement_rate DESC NULLS LAST, label_id
    )::INT AS rate_rank
FROM totals
