-- uses: term_scores
SELECT s.account_id, s.term,
    row_number() OVER (
        PARTITION BY s.account_id, s.term
        ORDER BY round(weight * engagement_rate, 9) DESC, post_id
    )::INT AS post_rank,
    post_id, weight * engagement_rate AS contribution, contribution / total AS score_share
FROM term_scores s JOIN tfidf_by_account USING (account_id, term) JOIN judged_posts USING (post_id)
QUALIFY post_rank <= 3
