-- All pairs of posts of one account with different texts.
-- uses: unit_vectors
SELECT a.post_id, account_id, b.post_id AS neighbour_id,
    array_inner_product(a.vector, b.vector) AS cosine
FROM unit_vectors a JOIN unit_vectors b USING (account_id)
WHERE coalesce(a.post_text, '') <> coalesce(b.post_text, '')
