SELECT id, count(*) AS appearances, count(*) FILTER (position <= 10) AS top_ten,
       min(position) AS best_position, avg(position) AS mean_position,
       first(instant ORDER BY position, instant) AS first_best_time
FROM (SELECT DISTINCT fetch_time, payload, instant, position, id FROM chart_items)
GROUP BY id
