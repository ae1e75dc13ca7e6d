-- uses: account_vocabulary
SELECT post_id, account_id, term,
    occurrences * idf / sqrt(sum((occurrences * idf) ** 2) OVER (PARTITION BY post_id)) AS weight
FROM post_terms JOIN judged_posts USING (post_id) JOIN account_vocabulary USING (account_id, term)
WHERE state = 'scorable'
