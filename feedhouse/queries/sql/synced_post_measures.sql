-- The posts table after all runs, without the labels and places that the models decide.
-- uses: collect_posts
SELECT * EXCLUDE (
    run_date, row_no, format_id, content_pillar_id, strategy_pillar_id, umap_x, umap_y)
FROM (
    SELECT *, 0 AS row_no FROM stored_posts
    UNION ALL BY NAME SELECT *, run_date::TIMESTAMP AS updated_at FROM collect_posts
)
QUALIFY row_number() OVER (PARTITION BY row_hash ORDER BY updated_at DESC NULLS LAST, row_no) = 1
