-- uses: posts_by_run as post_feed, term_scores
SELECT md5(account || '|' || term) AS row_hash, account AS account_id, term,
    arg_max(engagement_score, run) AS engagement_score, max(run)::TIMESTAMP AS updated_at
FROM (SELECT unnest(account_id), term, engagement_score FROM term_scores)
GROUP BY account, term
