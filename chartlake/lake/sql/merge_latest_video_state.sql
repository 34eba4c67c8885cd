SELECT id, min(fetch_time) OVER (PARTITION BY id) AS first_fetch, fetch_time, title,
       view_count, like_count, comment_count
FROM all_typed
WHERE fetch_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY fetch_time DESC, view_count DESC NULLS LAST, like_count DESC NULLS LAST,
             comment_count DESC NULLS LAST, title DESC NULLS LAST
) = 1
