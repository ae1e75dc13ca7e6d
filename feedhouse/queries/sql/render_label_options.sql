-- uses: account_labels
WITH lists AS (
    SELECT account_id, label_kind, count(*) AS size,
        string_agg(label_id || ' -> ' || label_name, chr(10) ORDER BY label_id) AS lines
    FROM account_labels GROUP BY ALL
)
SELECT account_id,
    concat('FORMATS:', chr(10), max(lines) FILTER (label_kind = 'format')) AS format_options,
    concat('CONTENT PILLARS:', chr(10), max(lines) FILTER (label_kind = 'content_pillar'))
        AS content_options,
    concat('STRATEGY PILLARS:', chr(10), max(lines) FILTER (label_kind = 'strategy_pillar'))
        AS strategy_options,
    coalesce(max(size) FILTER (label_kind = 'strategy_pillar'), 0)::INT AS strategy_count
FROM social_accounts LEFT JOIN lists USING (account_id)
GROUP BY account_id
