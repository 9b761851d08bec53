WITH filled AS (
    SELECT file_name, line, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place
    FROM view_lines
    WHERE trim(line, ' ') <> ''
),
files AS (
    SELECT file_name,
           min(line) FILTER (place = 1) AS header,
           count(*) FILTER (place > 1) AS data_lines,
           count(*) FILTER (place > 1 AND line = 'email,pages') AS repeated_headers
    FROM (SELECT DISTINCT file_name FROM view_lines)
    LEFT JOIN filled USING (file_name)
    GROUP BY file_name
)
SELECT file_name, header,
       CASE
           WHEN header IS NULL THEN 'empty'
           WHEN regexp_full_match(bare, ' *email *, *pages *') THEN 'ok'
           WHEN regexp_full_match(bare, ' *pages *, *email *') THEN 'swapped'
           WHEN contains(header, '@') THEN 'missing'
           ELSE 'unknown'
       END AS verdict,
       data_lines, repeated_headers
FROM (SELECT *, lower(replace(replace(header, chr(65279), ''), '"', '')) AS bare FROM files)
