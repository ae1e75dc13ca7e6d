-- uses: legacy_accounts
SELECT chan, acc, md5(account_id || '|' || coalesce(term, 'None')) AS row_hash, account_id, term,
    if(isfinite(engagement_score), engagement_score, NULL) AS engagement_score,
    TIMESTAMP '2026-02-01' AS updated_at
FROM legacy_terms LEFT JOIN legacy_accounts USING (chan, acc)
