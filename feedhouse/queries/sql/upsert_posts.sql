-- uses: keyed_feed
SELECT * EXCLUDE (post_id, format_id, content_pillar_id, strategy_pillar_id, umap_x, umap_y)
FROM (
    SELECT * FROM stored_posts
    UNION ALL BY NAME SELECT * FROM keyed_feed WHERE updated_at IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY row_hash ORDER BY updated_at DESC NULLS LAST, post_id NULLS FIRST) = 1
