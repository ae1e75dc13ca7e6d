-- The header and data rows of the chosen files, by account and feed.
-- uses: route_exports, csv_cells, sheet_rows
SELECT run_date, account_id, file_name, modified_at, row_no, cells,
    CASE
        WHEN file_kind = 'overview' THEN 'x_metrics'
        WHEN file_kind = 'posts' THEN 'x_posts'
        WHEN sheet_no = 1 THEN 'linkedin_metrics'
        WHEN sheet_no = 2 AND file_kind = 'content' THEN 'linkedin_posts'
    END AS feed
FROM (
    SELECT run_date, file_name, 'X' AS channel, row_no, list(cell ORDER BY column_no) AS cells
    FROM csv_cells GROUP BY ALL
    UNION ALL BY NAME
    SELECT *, 'LinkedIn' AS channel FROM sheet_rows
)
JOIN route_exports USING (run_date, file_name, channel)
JOIN export_files USING (run_date, file_name)
WHERE chosen AND row_no >= 0
