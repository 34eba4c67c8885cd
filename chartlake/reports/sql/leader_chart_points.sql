WITH readings AS (
    SELECT id, partition_dt, fetch_time,
           unnest(['view_count', 'like_count', 'comment_count']) AS counter,
           unnest([view_count, like_count, comment_count]) AS reading
    FROM videos
),
leaders AS (
    SELECT counter, id FROM readings GROUP BY counter, id
    QUALIFY row_number() OVER (PARTITION BY counter ORDER BY max(reading) DESC NULLS LAST, id) <= 5
),
titles AS (SELECT DISTINCT id, title AS borne FROM videos WHERE title <> '')
SELECT counter, id, coalesce(borne, id) AS title, date_trunc('hour', fetch_time) AS hour,
       count(*) AS n_readings, min(reading) AS low, avg(reading) AS mean_value, max(reading) AS high
FROM readings JOIN leaders USING (counter, id) LEFT JOIN titles USING (id)
WHERE partition_dt >= DATE '2024-01-22' AND fetch_time IS NOT NULL AND reading IS NOT NULL
  AND (borne IS NOT NULL OR counter = 'view_count')
GROUP BY ALL
