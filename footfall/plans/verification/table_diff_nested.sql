WITH both_sides AS (
    SELECT *, 1 AS weight FROM user_traits UNION ALL SELECT *, -1 FROM user_traits_copy
),
balances AS (
    SELECT email, sum(weight) AS surplus
    FROM both_sides
    GROUP BY email, tags, list_sort(map_entries(settings)), device
    HAVING surplus <> 0
)
SELECT email,
       sum(greatest(surplus, 0))::BIGINT AS left_only,
       sum(greatest(-surplus, 0))::BIGINT AS right_only
FROM balances
GROUP BY email
