-- uses: parse_label_replies, similar_posts_topk
WITH given AS (
    SELECT post_id, unnest(['format', 'content_pillar', 'strategy_pillar']) AS label_kind,
        unnest([format_id, content_pillar_id, strategy_pillar_id]) AS label_id
    FROM parse_label_replies
), winners AS (
    SELECT s.post_id, label_kind, label_id, count(*) AS votes,
        sum(count(*)) OVER (PARTITION BY s.post_id, label_kind) AS voters
    FROM similar_posts_topk s JOIN given g ON g.post_id = neighbour_id AND label_id IS NOT NULL
    GROUP BY s.post_id, label_kind, label_id
    QUALIFY row_number() OVER (
        PARTITION BY s.post_id, label_kind ORDER BY votes DESC, min(neighbour_rank)) = 1
)
SELECT post_id, label_kind, w.label_id, coalesce(votes, 0)::INT AS votes,
    coalesce(voters, 0)::INT AS voters
FROM given g LEFT JOIN winners w USING (post_id, label_kind)
WHERE g.label_id IS NULL
