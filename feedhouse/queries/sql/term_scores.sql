-- uses: tfidf_by_account
SELECT account_id, term, total, post_count, round(total / best, 4) AS engagement_score
FROM (
    SELECT t.account_id, term, sum(weight * engagement_rate) AS total, count(*) AS post_count,
        max(total) OVER (PARTITION BY t.account_id) AS best
    FROM tfidf_by_account t JOIN judged_posts USING (post_id)
    GROUP BY t.account_id, term
)
WHERE best > 0 AND total / best > 0.05
