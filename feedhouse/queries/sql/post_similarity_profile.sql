-- uses: account_pairs
SELECT post_id, account_id, count(cosine) AS candidate_count, 1 - avg(cosine) AS mean_distance
FROM unit_vectors LEFT JOIN account_pairs USING (post_id, account_id)
WHERE account_id IS NOT NULL
GROUP BY ALL
