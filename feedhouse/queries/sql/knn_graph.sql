-- uses: unit_vectors
SELECT post_id,
    row_number() OVER (
        PARTITION BY post_id ORDER BY neighbour_id <> post_id, distance, neighbour_id
    )::INT AS neighbour_rank,
    neighbour_id, distance
FROM (
    SELECT a.post_id, b.post_id AS neighbour_id,
        if(a.post_id = b.post_id, 0, abs(round(1 - array_inner_product(a.vector, b.vector), 6)))
            AS distance
    FROM unit_vectors a, unit_vectors b
)
QUALIFY neighbour_rank <= 15
