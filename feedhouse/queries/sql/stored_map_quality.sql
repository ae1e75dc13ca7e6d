-- uses: map_anchors
WITH pairs AS (
    SELECT a.row_hash, b.row_hash AS other,
        round(1 - array_inner_product(a.vector, b.vector), 6) AS cosine_distance,
        round(sqrt((a.umap_x - b.umap_x) ** 2 + (a.umap_y - b.umap_y) ** 2), 6) AS map_distance
    FROM map_anchors a JOIN map_anchors b ON a.row_hash <> b.row_hash
), ranked AS (
    SELECT row_hash,
        row_number() OVER (PARTITION BY row_hash ORDER BY cosine_distance, other) AS by_meaning,
        row_number() OVER (PARTITION BY row_hash ORDER BY map_distance, other) AS on_map
    FROM pairs
    QUALIFY by_meaning <= 14
)
SELECT row_hash, account_id, count(by_meaning)::INT AS neighbours,
    (count(*) FILTER (on_map <= 14))::INT AS shared_neighbours,
    shared_neighbours / nullif(neighbours, 0) AS recall
FROM map_anchors LEFT JOIN ranked USING (row_hash)
GROUP BY row_hash, account_id
