-- uses: account_pairs
SELECT post_id, account_id,
    row_number() OVER (PARTITION BY post_id ORDER BY round(cosine, 6) DESC, neighbour_id)::INT
        AS neighbour_rank,
    neighbour_id, round(cosine, 6) AS similarity
FROM account_pairs
QUALIFY neighbour_rank <= 5
