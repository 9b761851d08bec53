WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no,
           doc_id,
           coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [x FOR x IN string_split(body, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS 4 PRECEDING) AS phrase
    FROM placed
),
repeats AS (
    SELECT row_no, count(DISTINCT covered) AS n
    FROM (
        SELECT row_no, unnest(range(place - 4, place + 1)) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1)
    )
    GROUP BY row_no
),
stutters AS (SELECT row_no, count(*) AS n FROM windows WHERE word = phrase[-2] GROUP BY row_no)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT (
           base_failed
           OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words
           OR coalesce(stutters.n, 0) > greatest(0.35 * n_words, 5)
           OR n_symbols > greatest(0.1 * n_words, 3)
           OR len(regexp_extract_all(body, '[0-9]')) > greatest(0.5 * word_chars, 49)
           OR len(regexp_extract_all(body, '\p{Lu}')) > 0.4 * word_chars
           OR len(regexp_extract_all(body, '!')) > 0.5 * n_words
           OR len(regexp_extract_all(body, '[\x00-\x08\x0E-\x1F\x{FFFD}]'))
               > greatest(0.01 * word_chars, 2)
           OR n_dup_lines > greatest(0.7 * len(lines), 9)
           OR len([x FOR x IN lines IF x LIKE '%...' OR x LIKE '%…']) > greatest(0.3 * len(lines), 2)
       ) AS kept
FROM texts
LEFT JOIN repeats USING (row_no)
LEFT JOIN stutters USING (row_no)
