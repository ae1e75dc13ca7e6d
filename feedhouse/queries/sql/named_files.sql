-- The visible files with the channel and kind that their names give.
SELECT *,
    CASE
        WHEN contains(file_name, '.xls') THEN 'LinkedIn' WHEN contains(file_name, '.csv') THEN 'X'
    END AS channel,
    CASE channel
        WHEN 'LinkedIn' THEN if(contains(file_name, 'content'), 'content', 'other')
        WHEN 'X' THEN if(contains(file_name, 'overview'), 'overview', 'posts')
    END AS file_kind
FROM export_files
WHERE contains(file_name, '.') AND NOT starts_with(file_name, '.')
