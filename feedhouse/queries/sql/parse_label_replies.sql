-- DuckDB's JSON reader allows trailing commas, so those are looked for outside the strings.
WITH replies AS (
    SELECT post_id, brand_id, label_reply,
        if(json_valid(label_reply) AND regexp_matches(label_reply, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(label_reply, '"(?:[^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]|(?i:nan|inf)'
        ), label_reply, NULL)::JSON AS reply
    FROM post_feed LEFT JOIN social_accounts USING (account_id)
), claims AS (
    SELECT post_id, brand_id, kind, try_cast(trim(regexp_extract(
        json_extract(reply, '$.' || kind || '_id')::VARCHAR, '^("\d+"|[-\d].*)$'
    ), '"') AS DOUBLE) AS claimed
    FROM (SELECT *, unnest(['format', 'content_pillar', 'strategy_pillar']) AS kind FROM replies)
), accepted AS (
    SELECT post_id, kind, label_id
    FROM claims c JOIN label_options o ON label_kind = kind AND label_id = claimed
    WHERE kind <> 'strategy_pillar' OR o.brand_id = c.brand_id
)
SELECT post_id,
    max(label_id) FILTER (kind = 'format') AS format_id,
    max(label_id) FILTER (kind = 'content_pillar') AS content_pillar_id,
    max(label_id) FILTER (kind = 'strategy_pillar') AS strategy_pillar_id,
    CASE
        WHEN count(label_reply) = 0 THEN 'no_reply'
        WHEN count(reply) = 0 THEN 'invalid_json'
        WHEN count(label_id) < 3 THEN 'bad_label'
    END AS label_error
FROM replies LEFT JOIN accepted USING (post_id)
GROUP BY post_id
