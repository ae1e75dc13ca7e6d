-- uses: similar_posts_topk
SELECT p.post_id, count(neighbour_id)::INT AS neighbour_count,
    coalesce(
        string_agg('- ' || left(coalesce(n.post_text, ''), 300), chr(10) ORDER BY neighbour_rank)
            FILTER (neighbour_id IS NOT NULL),
        ''
    ) AS context
FROM post_feed p
LEFT JOIN similar_posts_topk s ON s.post_id = p.post_id
LEFT JOIN post_feed n ON n.post_id = neighbour_id
GROUP BY p.post_id
