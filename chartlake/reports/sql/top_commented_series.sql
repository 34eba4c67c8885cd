WITH leaders AS (SELECT id FROM videos GROUP BY id ORDER BY max(comment_count) DESC NULLS LAST, id LIMIT 5),
titles AS (SELECT DISTINCT id, title FROM videos WHERE title <> '')
SELECT id, titles.title, fetch_time, comment_count
FROM week JOIN leaders USING (id) JOIN titles USING (id)
