WITH RECURSIVE renames AS (
    SELECT * FROM account_changes
    WHERE kind = 'rename' AND email IS NOT NULL AND new_email IS NOT NULL
),
links AS (
    SELECT email, new_email AS neighbour FROM renames UNION SELECT new_email, email FROM renames
),
-- Each address spreads to the greater ones that it can reach, so a group's least reaches them all.
reached(email, origin) AS (
    SELECT email, email FROM links
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (email) WHERE origin < neighbour
),
members AS (
    SELECT email, min(origin) AS person
    FROM (FROM reached UNION ALL SELECT email, email FROM user_pageviews WHERE email IS NOT NULL)
    GROUP BY email
),
current_addresses AS (
    SELECT person, last(new_email ORDER BY requested_at, change_id) AS address
    FROM renames
    JOIN members USING (email)
    GROUP BY person
)
SELECT coalesce(address, person) AS email,
       count(DISTINCT members.email) AS addresses,
       coalesce(sum(page_view), 0)::BIGINT AS page_view,
       min(created_date) AS created_date,
       max(last_active) AS last_active
FROM members
LEFT JOIN current_addresses USING (person)
LEFT JOIN user_pageviews USING (email)
GROUP BY person, address
