WITH data_lines AS (
    SELECT file_name, line_no, line,
           len(string_split(regexp_replace(line, '"[^"]*"', '', 'g'), ',')) AS fields,
           trim(trim(regexp_extract(line, '^("[^"]*"|[^,]*)', 1), '"'), ' ') AS address
    FROM view_lines
    WHERE trim(line, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
)
SELECT file_name, line_no, line,
       CASE
           WHEN NOT regexp_full_match(line, '("[^"]*"|[^",]*)(,("[^"]*"|[^",]*))*')
               THEN 'stray_quote'
           WHEN fields < 2 THEN 'too_few_fields'
           WHEN fields > 2 THEN 'too_many_fields'
           WHEN address = '' THEN 'missing_email'
           WHEN NOT regexp_full_match(address, '[^@]+@[^@]+') THEN 'bad_email'
       END AS reason
FROM data_lines
WHERE reason IS NOT NULL
