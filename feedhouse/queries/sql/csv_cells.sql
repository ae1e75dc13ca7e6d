-- Every cell of every CSV text; the header is row 0.
WITH texts AS (
    SELECT run_date, file_name, regexp_extract_all(
        regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10),
        '("(?:[^"]|"")*"|[^,\n]*?)(,|\r?\n)'
    ) AS tokens
    FROM export_files
), tokens AS (
    SELECT run_date, file_name, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM texts
), lines AS (
    SELECT *, count(*) FILTER (ends_with(token, chr(10))) OVER (
        PARTITION BY run_date, file_name ORDER BY place
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS line, regexp_replace(token, '(,|\r?\n)$', '') AS raw
    FROM tokens
), filled AS (
    SELECT * FROM lines
    QUALIFY raw <> '' OR count(*) OVER (PARTITION BY run_date, file_name, line) > 1
)
SELECT run_date, file_name,
    dense_rank() OVER (PARTITION BY run_date, file_name ORDER BY line)::INT - 1 AS row_no,
    row_number() OVER (PARTITION BY run_date, file_name, line ORDER BY place)::INT AS column_no,
    if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw) AS cell
FROM filled
