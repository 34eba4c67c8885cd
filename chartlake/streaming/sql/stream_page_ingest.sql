SELECT id, instant AS fetch_time, instant::DATE AS partition_dt, max(view_count) AS view_count,
       max(like_count) AS like_count, max(comment_count) AS comment_count
FROM chart_items
GROUP BY id, instant
