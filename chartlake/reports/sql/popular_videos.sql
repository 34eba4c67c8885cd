WITH leaders AS (
    SELECT id, count(*) AS counted FROM week GROUP BY id ORDER BY counted DESC, id LIMIT 10
)
SELECT DISTINCT id, title, counted, 'https://video.example/watch?v=' || id AS url
FROM week JOIN leaders USING (id)
WHERE length(title) > 1
