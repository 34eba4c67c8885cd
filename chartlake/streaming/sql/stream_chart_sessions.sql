WITH marked AS (
    SELECT id, fetch_time, view_count,
           fetch_time > lag(fetch_time) OVER (PARTITION BY id ORDER BY fetch_time) + INTERVAL 12 HOUR AS comes_back
    FROM videos WHERE fetch_time IS NOT NULL
)
SELECT id, min(fetch_time) AS stay_start, max(fetch_time) AS stay_end, count(*) AS n_rows,
       max(view_count) AS peak_views
FROM (SELECT *, count(*) FILTER (comes_back) OVER (PARTITION BY id ORDER BY fetch_time) AS stay FROM marked)
GROUP BY id, stay
