-- Why each post of an account can or cannot be scored.
SELECT post_id, account_id, engagement_rate,
    CASE
        WHEN NOT coalesce(regexp_matches(post_text, '[^\s\v\x{85}\pZ]'), false) THEN 'no_text'
        WHEN NOT coalesce(isfinite(engagement_rate), false) THEN 'no_rate'
        ELSE 'scorable'
    END AS state
FROM post_feed
WHERE account_id IS NOT NULL
