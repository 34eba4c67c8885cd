WITH changes AS (
    SELECT * FROM (
        SELECT id, fetch_time, max(title) AS title
        FROM videos WHERE fetch_time IS NOT NULL AND title <> '' GROUP BY id, fetch_time
    )
    QUALIFY title IS DISTINCT FROM lag(title) OVER (PARTITION BY id ORDER BY fetch_time)
)
SELECT id, (row_number() OVER periods)::INT AS version, title, fetch_time AS valid_from,
       lead(fetch_time) OVER periods AS valid_to
FROM changes
WINDOW periods AS (PARTITION BY id ORDER BY fetch_time)
