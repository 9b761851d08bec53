SELECT row_number() OVER (
           ORDER BY email NULLS LAST, page_view NULLS LAST,
                    created_date NULLS LAST, last_active NULLS LAST
       ) AS row_no,
       email, page_view, created_date, last_active
FROM user_pageviews
