-- The enriched feed without its map coordinates.
-- uses: keyed_feed, parse_label_replies
-- The empty first part only puts the columns in the order of the table.
SELECT NULL::BIGINT AS post_id, * EXCLUDE (umap_x, umap_y) FROM stored_posts WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (label_error) REPLACE (TIMESTAMP '2026-03-06' AS updated_at)
FROM keyed_feed JOIN parse_label_replies USING (post_id)
