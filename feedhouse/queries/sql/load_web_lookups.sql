WITH offered AS (
    SELECT 'sources' AS table_name, source_id AS member_id, brand_id, utm_source, utm_medium,
        utm_campaign, [utm_source, utm_medium, utm_campaign] AS names
    FROM traffic_sources
    UNION ALL BY NAME
    SELECT 'websites' AS table_name, website_id AS member_id, brand_id, site_url, page_name,
        property_id, [page_name] AS names
    FROM websites
), checked AS (
    SELECT *, CASE
        WHEN brand_id IS NULL OR table_name = 'websites'
            AND (site_url IS NULL OR page_name IS NULL OR property_id IS NULL) THEN 'missing'
        WHEN trim(site_url, ' ') = '' OR trim(page_name, ' ') = '' THEN 'empty'
        WHEN greatest(length(utm_source), length(utm_medium), length(utm_campaign)) > 30
            OR length(site_url) > 200 OR length(page_name) > 20 THEN 'too_long'
        WHEN property_id < 1 THEN 'not_positive'
        WHEN brand_id NOT IN (SELECT brand_id FROM brands WHERE length(brand_name) <= 20)
            THEN 'no_brand'
    END AS refusal
    FROM offered
), ranked AS (
    SELECT *, if(refusal IS NULL AND list_count(names) = len(names), nullif(min(member_id) OVER (
        PARTITION BY table_name, brand_id, refusal,
            list_transform(names, lambda name: lower(strip_accents(rtrim(name, ' '))))
    ), member_id), NULL) AS kept_id
    FROM checked
)
SELECT * EXCLUDE (names, refusal, kept_id),
    coalesce(refusal, if(kept_id IS NULL, 'loaded', 'duplicate')) AS outcome, kept_id
FROM ranked
