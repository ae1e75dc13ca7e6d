-- uses: sync_metrics, synced_post_measures, sync_terms
WITH loaded AS (
    SELECT 'metrics' AS target, row_hash, account_id, updated_at, engagement_rate AS measure
    FROM sync_metrics
    UNION ALL
    SELECT 'posts', row_hash, account_id, updated_at, engagement_rate FROM synced_post_measures
    UNION ALL
    SELECT 'terms', row_hash, account_id, updated_at, engagement_score FROM sync_terms
), held AS (
    SELECT 'metrics' AS target, row_hash, updated_at FROM stored_metrics
    UNION ALL
    SELECT 'posts', row_hash, updated_at FROM stored_posts
)
SELECT loaded.*,
    CASE
        WHEN held.row_hash IS NULL THEN 'inserted'
        WHEN loaded.updated_at IS DISTINCT FROM held.updated_at THEN 'replaced'
        ELSE 'kept'
    END AS outcome
FROM loaded LEFT JOIN held USING (target, row_hash)
