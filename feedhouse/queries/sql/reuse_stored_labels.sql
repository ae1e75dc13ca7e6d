-- uses: account_labels
WITH sound AS (
    SELECT row_hash AS stored_hash, f.label_name AS format_name,
        c.label_name AS content_pillar_name, s.label_name AS strategy_pillar_name
    FROM stored_posts
    JOIN account_labels f USING (account_id)
    JOIN account_labels c USING (account_id)
    JOIN account_labels s USING (account_id)
    WHERE f.label_kind = 'format' AND f.label_id = format_id
        AND c.label_kind = 'content_pillar' AND c.label_id = content_pillar_id
        AND s.label_kind = 'strategy_pillar' AND s.label_id = strategy_pillar_id
), matched AS (
    SELECT post_id, min(row_hash) AS stored_hash
    FROM post_feed LEFT JOIN stored_posts USING (account_id, post_text)
    GROUP BY post_id
)
SELECT post_id, stored_hash,
    if(stored_hash IS NULL, 'new', if(format_name IS NULL, 'relabel', 'reuse')) AS decision,
    format_name, content_pillar_name, strategy_pillar_name
FROM matched LEFT JOIN sound USING (stored_hash)
