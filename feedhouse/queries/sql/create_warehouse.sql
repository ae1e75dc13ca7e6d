WITH loaded AS (
    SELECT * FROM brands WHERE length(brand_name) <= 20
), offered AS (
    SELECT 'accounts' AS table_name, account_id AS member_id, channel AS member_name, brand_id
    FROM social_accounts SEMI JOIN loaded USING (brand_id)
    UNION ALL
    SELECT label_kind || 's', label_id, label_name, NULL
    FROM label_options WHERE label_kind IN ('format', 'content_pillar')
    UNION ALL
    SELECT 'strategy_pillars', label_id, label_name, brand_id
    FROM label_options SEMI JOIN loaded USING (brand_id) WHERE label_kind = 'strategy_pillar'
)
SELECT * FROM offered
WHERE trim(member_name, ' ') <> '' AND length(member_name) <= CASE table_name
    WHEN 'formats' THEN 32 WHEN 'strategy_pillars' THEN 50 ELSE 20 END
QUALIFY member_id = min(member_id) OVER (
    PARTITION BY table_name, brand_id, lower(strip_accents(rtrim(member_name, ' '))))
UNION ALL
SELECT 'brands', brand_id, brand_name, NULL FROM loaded
