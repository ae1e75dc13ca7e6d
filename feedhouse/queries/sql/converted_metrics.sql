-- uses: legacy_accounts
SELECT chan, acc, account_id, metric_date, TIMESTAMP '2026-02-01' AS updated_at,
    md5(account_id || '|' || coalesce(strftime(metric_date, '%Y-%m-%d %H:%M:%S'), 'None'))
        AS row_hash,
    if(isfinite(engagement_rate), engagement_rate, NULL) AS engagement_rate,
    try_cast(floor(COLUMNS('s$|^followers_')) AS BIGINT)
FROM legacy_metrics LEFT JOIN legacy_accounts USING (chan, acc)
