-- uses: upsert_posts
WITH accepted AS (
    SELECT *, row_number() OVER (PARTITION BY row_hash ORDER BY updated_at DESC, post_id) AS place
    FROM keyed_feed
    WHERE updated_at IS NOT NULL
)
SELECT post_id, a.row_hash,
    CASE
        WHEN a.row_hash IS NULL THEN 'rejected'
        WHEN place > 1 THEN 'superseded'
        WHEN s.row_hash IS NULL THEN 'inserted'
        WHEN s.updated_at IS NULL OR s.updated_at < a.updated_at THEN 'replaced'
        ELSE 'stale'
    END AS outcome,
    s.updated_at AS updated_before, u.updated_at AS updated_after
FROM post_feed
LEFT JOIN accepted a USING (post_id)
LEFT JOIN stored_posts s ON s.row_hash = a.row_hash
LEFT JOIN upsert_posts u ON u.row_hash = a.row_hash
