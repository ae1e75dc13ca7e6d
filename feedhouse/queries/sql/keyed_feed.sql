-- The feed's rows of registered accounts, keyed, with their measures as the warehouse holds them.
SELECT post_id, md5(account_id || '|' || coalesce(post_text, 'None')) AS row_hash, account_id,
    post_text, post_url, posted_at, updated_at,
    if(isfinite(COLUMNS('_rate$')), COLUMNS('_rate$'), NULL),
    try_cast(floor(COLUMNS('s$|_gained$')) AS BIGINT)
FROM post_feed
WHERE account_id IN (SELECT account_id FROM social_accounts)
