-- Every row of every sheet, numbered so that the header is row 0.
WITH pages AS (
    SELECT run_date, file_name, unnest(sheets) AS sheet,
        generate_subscripts(sheets, 1)::INT AS sheet_no
    FROM export_files
)
SELECT run_date, file_name, sheet_no, unnest(sheet) AS cells,
    generate_subscripts(sheet, 1)::INT - if(contains(file_name, 'content'), 2, 1) AS row_no
FROM pages
