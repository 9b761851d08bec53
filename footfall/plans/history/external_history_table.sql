SELECT email, page_view, created_date, last_active FROM user_pageviews_copy
