WITH labels AS (
    SELECT label_kind || 's' AS table_name, label_id AS id, label_name,
        if(label_kind = 'strategy_pillar', brand_id, NULL) AS brand_id
    FROM label_options WHERE label_kind IN ('format', 'content_pillar', 'strategy_pillar')
), members AS (
    SELECT *, coalesce(id::VARCHAR, row_hash) AS row_key
    FROM (
        SELECT 'brands' AS table_name, brand_id AS id, brand_name FROM brands
        UNION ALL BY NAME
        SELECT 'accounts' AS table_name, account_id AS id, brand_id, channel FROM social_accounts
        UNION ALL BY NAME SELECT * FROM labels
        UNION ALL BY NAME SELECT 'sources' AS table_name, source_id AS id, * FROM traffic_sources
        UNION ALL BY NAME SELECT 'websites' AS table_name, website_id AS id, * FROM websites
        UNION ALL BY NAME SELECT 'metrics' AS table_name, * FROM stored_metrics
        UNION ALL BY NAME SELECT 'posts' AS table_name, * FROM stored_posts
        UNION ALL BY NAME SELECT 'terms' AS table_name, * FROM stored_terms
    )
), tests AS (
    SELECT table_name, row_key, unnest([
        ('brand_name', 'max_chars', length(brand_name) > 20),
        ('channel', 'not_empty', trim(channel, ' ') = ''),
        ('channel', 'max_chars', length(channel) > 20),
        ('label_name', 'not_empty', trim(label_name, ' ') = ''),
        ('label_name', 'max_chars', length(label_name)
            > CASE table_name WHEN 'formats' THEN 32 WHEN 'content_pillars' THEN 20 ELSE 50 END),
        ('brand_id', 'not_null',
            brand_id IS NULL AND table_name IN ('strategy_pillars', 'sources', 'websites')),
        ('utm_source', 'max_chars', length(utm_source) > 30),
        ('utm_medium', 'max_chars', length(utm_medium) > 30),
        ('utm_campaign', 'max_chars', length(utm_campaign) > 30),
        ('site_url', 'not_null', site_url IS NULL AND table_name = 'websites'),
        ('site_url', 'not_empty', trim(site_url, ' ') = ''),
        ('site_url', 'max_chars', length(site_url) > 200),
        ('page_name', 'not_null', page_name IS NULL AND table_name = 'websites'),
        ('page_name', 'not_empty', trim(page_name, ' ') = ''),
        ('page_name', 'max_chars', length(page_name) > 20),
        ('property_id', 'not_null', property_id IS NULL AND table_name = 'websites'),
        ('property_id', 'not_positive', property_id < 1),
        ('row_hash', 'max_chars', length(row_hash) > 32),
        ('post_url', 'max_chars', length(post_url) > 100),
        ('post_text', 'max_bytes', strlen(post_text) > 65535),
        ('term', 'max_chars', length(term) > 300),
        ('brand_id', 'no_parent', brand_id NOT IN (SELECT brand_id FROM brands)),
        ('account_id', 'no_parent', account_id NOT IN (SELECT account_id FROM social_accounts)),
        ('format_id', 'no_parent',
            format_id NOT IN (SELECT id FROM labels WHERE table_name = 'formats')),
        ('content_pillar_id', 'no_parent',
            content_pillar_id NOT IN (SELECT id FROM labels WHERE table_name = 'content_pillars')),
        ('strategy_pillar_id', 'no_parent', strategy_pillar_id
            NOT IN (SELECT id FROM labels WHERE table_name = 'strategy_pillars')),
        ('strategy_pillar_id', 'other_brand', EXISTS (
            FROM labels l, social_accounts a
            WHERE l.table_name = 'strategy_pillars' AND l.id = m.strategy_pillar_id
                AND a.account_id = m.account_id AND l.brand_id IS DISTINCT FROM a.brand_id))
    ]::STRUCT(column_name VARCHAR, rule_name VARCHAR, broken BOOLEAN)[], recursive := true)
    FROM members m
), keys AS (
    SELECT table_name, id, row_key, CASE table_name
        WHEN 'metrics' THEN [account_id::VARCHAR, metric_date::VARCHAR]
        WHEN 'posts' THEN [account_id::VARCHAR, post_text]
        WHEN 'terms' THEN [account_id::VARCHAR, term]
        ELSE list_transform(CASE table_name
            WHEN 'accounts' THEN [brand_id::VARCHAR, channel]
            WHEN 'strategy_pillars' THEN [brand_id::VARCHAR, label_name]
            WHEN 'sources' THEN [brand_id::VARCHAR, utm_source, utm_medium, utm_campaign]
            WHEN 'websites' THEN [brand_id::VARCHAR, page_name]
            ELSE [label_name]
        END, lambda name: lower(strip_accents(rtrim(name, ' '))))
    END AS key
    FROM members
)
SELECT table_name, row_key, column_name, rule_name, NULL::VARCHAR AS first_key
FROM tests WHERE broken
UNION ALL
SELECT table_name, row_key, 'key', 'duplicate',
    first(row_key) OVER (PARTITION BY table_name, key ORDER BY id, row_key)
FROM keys WHERE list_count(key) = len(key)
QUALIFY count(*) OVER (PARTITION BY table_name, key) > 1
