SELECT id, count(*) AS appearances, max(view_count) AS peak_views, max(like_count) AS peak_likes,
       max(comment_count) AS peak_comments,
       row_number() OVER (ORDER BY max(view_count) DESC NULLS LAST, id) AS view_rank
FROM video_snapshots
GROUP BY id
