-- The data rows with their cells by header, as text (t) and as numbers (n), and their day.
-- uses: export_rows
WITH named AS (
    SELECT r.*, coalesce(list_distinct(h.cells), []) AS headers,
        list_transform(headers, lambda name: nullif(r.cells[list_position(h.cells, name)], ''))
            AS texts
    FROM export_rows r JOIN export_rows h USING (run_date, account_id, file_name, feed)
    WHERE r.row_no > 0 AND h.row_no = 0
), mapped AS (
    SELECT * EXCLUDE (cells, texts), map(headers, texts) AS t,
        map(headers, list_transform(texts, lambda cell: if(
            regexp_full_match(cell, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *')
                AND isfinite(try_cast(cell AS DOUBLE)),
            try_cast(cell AS DOUBLE), NULL
        ))) AS n
    FROM named
)
SELECT *,
    CASE WHEN starts_with(feed, 'x_')
        THEN try_strptime(
            regexp_extract(t['Date'], '^[A-Za-z]{3}, ([A-Za-z]{3} \d\d?, \d{4})$', 1), '%b %d, %Y')
        ELSE try_strptime(
            regexp_extract(
                t[if(feed = 'linkedin_posts', 'Fecha de creación', 'Fecha')],
                '^\d\d?/\d\d?/\d{4}$'),
            '%m/%d/%Y')
    END AS day
FROM mapped
