WITH leaders AS (SELECT id FROM videos GROUP BY id ORDER BY max(view_count) DESC NULLS LAST, id LIMIT 5),
titles AS (SELECT DISTINCT id, title FROM videos WHERE title <> '')
SELECT coalesce(titles.title, id) AS title, fetch_time, view_count
FROM week JOIN leaders USING (id) LEFT JOIN titles USING (id)
