-- The labels that each account may use.
SELECT account_id, label_kind, label_id, label_name
FROM social_accounts a
JOIN label_options o ON label_kind IN ('format', 'content_pillar')
    OR label_kind = 'strategy_pillar' AND o.brand_id = a.brand_id
