-- uses: legacy_feed as post_feed, parse_label_replies
SELECT chan, acc, md5(account_id || '|' || coalesce(post_text, 'None')) AS row_hash, account_id,
    post_text, post_url, posted_at, format_id, content_pillar_id, strategy_pillar_id,
    if(isfinite(COLUMNS('_rate$|^umap_')), COLUMNS('_rate$|^umap_'), NULL),
    try_cast(floor(COLUMNS('s$|_gained$')) AS BIGINT),
    TIMESTAMP '2026-02-01' AS updated_at
FROM post_feed JOIN parse_label_replies USING (post_id)
