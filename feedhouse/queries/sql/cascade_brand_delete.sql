WITH pillars AS (
    SELECT label_id AS strategy_pillar_id, brand_id
    FROM label_options WHERE label_kind = 'strategy_pillar'
), owned_posts AS (
    SELECT row_hash, brand_id FROM stored_posts JOIN social_accounts USING (account_id)
    UNION SELECT row_hash, brand_id FROM stored_posts JOIN pillars USING (strategy_pillar_id)
), counted AS (
    SELECT brand_id,
        (SELECT count(*) FROM social_accounts WHERE brand_id = b.brand_id) AS account_count,
        (SELECT count(*) FROM pillars WHERE brand_id = b.brand_id) AS pillar_count,
        (SELECT count(*) FROM stored_metrics JOIN social_accounts USING (account_id)
            WHERE brand_id = b.brand_id) AS blocking_metrics,
        (SELECT count(*) FROM owned_posts WHERE brand_id = b.brand_id) AS blocking_posts
    FROM brands b
)
SELECT *, blocking_metrics + blocking_posts = 0 AS deleted,
    if(deleted, 0, 1 + account_count + pillar_count) AS rows_left
FROM counted
