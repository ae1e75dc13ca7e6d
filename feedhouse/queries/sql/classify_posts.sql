-- With the offline stand-in, which picks by the bytes of the prompt's MD5.
-- uses: prompt_bodies
WITH drawn AS (
    SELECT post_id, account_id,
        list_transform([1, 3, 5, 7], lambda i: ('0x' || substr(md5(prompt_body), i, 2))::INT) AS b
    FROM prompt_bodies JOIN post_feed USING (post_id)
), lists AS (
    SELECT account_id,
        list(label_id ORDER BY label_id) FILTER (label_kind = 'format') AS f,
        list(label_id ORDER BY label_id) FILTER (label_kind = 'content_pillar') AS c,
        list(label_id ORDER BY label_id) FILTER (label_kind = 'strategy_pillar') AS s
    FROM account_labels GROUP BY account_id
)
SELECT post_id,
    if(b[4] >= 16, f[b[1] % len(f) + 1], NULL) AS format_id,
    if(b[4] >= 16, c[b[2] % len(c) + 1], NULL) AS content_pillar_id,
    if(b[4] >= 16, s[b[3] % len(s) + 1], NULL) AS strategy_pillar_id,
    CASE
        WHEN b[4] < 8 THEN 'no_reply'
        WHEN b[4] < 16 THEN 'invalid_json'
        WHEN format_id + content_pillar_id + strategy_pillar_id IS NULL THEN 'bad_label'
    END AS label_error
FROM drawn LEFT JOIN lists USING (account_id)
