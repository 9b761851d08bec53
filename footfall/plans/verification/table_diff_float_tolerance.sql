WITH scores AS (
    SELECT email, CASE WHEN NOT isnan(score) THEN score END AS score, is_left
    FROM (
        SELECT email, score, true AS is_left FROM user_traits
        UNION ALL
        SELECT email, score, false FROM user_traits_copy
    )
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY email, is_left ORDER BY score NULLS LAST) AS pair_no
    FROM scores
)
SELECT coalesce(l.email, r.email) AS email,
       coalesce(l.pair_no, r.pair_no) AS pair_no,
       CASE
           WHEN r.pair_no IS NULL THEN 'left_only'
           WHEN l.pair_no IS NULL THEN 'right_only'
           WHEN l.score IS NOT DISTINCT FROM r.score THEN NULL
           WHEN isfinite(l.score) AND isfinite(r.score) AND abs(l.score - r.score)
               <= greatest(1e-8, 1e-5 * greatest(abs(l.score), abs(r.score))) THEN NULL
           ELSE 'changed'
       END AS finding,
       l.score AS left_score,
       r.score AS right_score
FROM (FROM numbered WHERE is_left) l
FULL JOIN (FROM numbered WHERE NOT is_left) r
    ON l.email IS NOT DISTINCT FROM r.email AND l.pair_no = r.pair_no
WHERE finding IS NOT NULL
