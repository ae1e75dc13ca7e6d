-- uses: map_anchors
WITH fresh AS (
    SELECT * FROM unit_vectors ANTI JOIN map_anchors USING (account_id, post_text)
), pairs AS (
    SELECT post_id, row_hash, abs(round(1 - array_inner_product(f.vector, a.vector), 6)) AS distance
    FROM fresh f, map_anchors a
), nearest AS (
    SELECT post_id, unnest(min({'distance': distance, 'row_hash': row_hash}, 15)) AS place
    FROM pairs GROUP BY post_id
), ranked AS (
    SELECT post_id, place, place.distance, row_hash, umap_x, umap_y
    FROM nearest JOIN map_anchors ON row_hash = place.row_hash
)
SELECT post_id, avg(umap_x) AS umap_x, avg(umap_y) AS umap_y,
    arg_min(row_hash, place) AS nearest_hash, min(distance) AS nearest_distance
FROM fresh LEFT JOIN ranked USING (post_id)
GROUP BY post_id
