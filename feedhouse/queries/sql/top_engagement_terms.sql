-- uses: term_scores
SELECT md5(account_id || '|' || term) AS row_hash, account_id, term, engagement_score,
    TIMESTAMP '2026-03-06' AS updated_at
FROM term_scores
