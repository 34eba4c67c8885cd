SELECT id, partition_dt, lag(partition_dt) OVER days AS previous_day, views, likes, comments,
       views - lag(views) OVER days AS view_gain, likes - lag(likes) OVER days AS like_gain,
       comments - lag(comments) OVER days AS comment_gain
FROM (
    SELECT id, partition_dt, max(view_count) AS views, max(like_count) AS likes,
           max(comment_count) AS comments
    FROM videos GROUP BY id, partition_dt
)
WINDOW days AS (PARTITION BY id ORDER BY partition_dt)
