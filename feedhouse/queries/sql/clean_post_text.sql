-- DuckDB lower-cases the dotted capital I to one code point; Unicode's full mapping gives two.
WITH lowered AS (
    SELECT post_id, lower(replace(post_text, 'İ', 'i' || chr(775))) AS text FROM post_feed
), unlinked AS (
    SELECT post_id, regexp_replace(text, 'http[^\s\v\x{85}\pZ]+', '', 'g') AS text FROM lowered
), unmentioned AS (
    SELECT post_id, regexp_replace(text, '@[\pL\pN_]+', '', 'g') AS text FROM unlinked
), untagged AS (
    SELECT post_id, regexp_replace(text, '#([\pL\pN_])', '\1', 'g') AS text FROM unmentioned
)
SELECT post_id, regexp_replace(text, '[^a-záéíóúüñ\s\v\x{85}\pZ]', ' ', 'g') AS clean_text
FROM untagged
