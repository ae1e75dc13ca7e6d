-- uses: similar_posts_topk
WITH RECURSIVE links AS (
    SELECT post_id, neighbour_id FROM similar_posts_topk
    INTERSECT SELECT neighbour_id, post_id FROM similar_posts_topk
), reach AS (
    SELECT post_id, post_id AS origin FROM unit_vectors WHERE account_id IS NOT NULL
    UNION
    SELECT neighbour_id, origin FROM reach JOIN links USING (post_id) WHERE origin < neighbour_id
)
SELECT post_id, account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    avg(if(isfinite(engagement_rate), engagement_rate, NULL)) OVER (PARTITION BY group_id)
        AS group_rate
FROM (SELECT post_id, min(origin) AS group_id FROM reach GROUP BY post_id)
JOIN unit_vectors USING (post_id)
