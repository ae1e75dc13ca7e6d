-- uses: route_exports
SELECT account_id, brand_id, channel, false AS is_new FROM social_accounts
UNION ALL
SELECT (SELECT coalesce(max(account_id), 0) FROM social_accounts)
    + row_number() OVER (ORDER BY brand_id, channel), brand_id, channel, true
FROM route_exports
WHERE brand_id IS NOT NULL AND channel IS NOT NULL AND account_id IS NULL
GROUP BY brand_id, channel
