-- Every non-empty value under its header name, with what it converts to.
WITH cells AS (
    SELECT path, file_type, line_number, is_header, unnest(fields) AS text, generate_subscripts(fields, 1) AS place
    FROM csv_lines
), headers AS (
    SELECT path, text AS name, min(place) AS place FROM cells WHERE is_header GROUP BY ALL
)
SELECT path, file_type, line_number, name, text,
    CASE WHEN regexp_full_match(text, ' *[+-]?\d+ *') THEN try_cast(text AS BIGINT) END AS whole,
    CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE)
    END AS number,
    CASE WHEN lower(trim(text, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim(text, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false
    END AS flag
FROM cells JOIN headers USING (path, place)
WHERE NOT is_header AND text <> ''
