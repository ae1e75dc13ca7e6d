-- uses: named_files
SELECT run_date, file_name, b.brand_id, f.channel, file_kind, account_id,
    account_id IS NOT NULL AND row_number() OVER (
        PARTITION BY run_date, account_id, file_kind,
            if(file_kind = 'other', coalesce(sheets[1][1], []), [])
        ORDER BY modified_at DESC, file_name DESC
    ) = 1 AS chosen
FROM named_files f
LEFT JOIN brands b ON file_keyword <> '' AND contains(file_name, file_keyword)
LEFT JOIN (
    SELECT brand_id, channel, min(account_id) AS account_id FROM social_accounts GROUP BY ALL
) a ON a.brand_id = b.brand_id AND a.channel = f.channel
