WITH nights AS (SELECT DATE '2024-01-24' + n::INT AS day FROM range(8) AS steps(n)),
night_tags AS (
    SELECT DISTINCT partition_dt AS day, tag,
           (partition_dt - 6) || 'T00 ' || partition_dt || 'T23' AS timeframe
    FROM raw_tags
),
lookups AS (
    SELECT night_tags.day, count(*) AS n_tags, count(attempt) AS n_answered
    FROM night_tags LEFT JOIN answers USING (tag, timeframe)
    GROUP BY ALL
),
written AS (
    SELECT day, day || '_' || name AS row_key, strftime(hour, 'value:%Y-%m-%d_%H') AS label
    FROM answer_points JOIN night_tags USING (day, tag) JOIN series_names USING (tag)
    WHERE interest IS NOT NULL
    QUALIFY tag = min(tag) OVER (PARTITION BY day, name)
),
held AS (SELECT row_key, label FROM written UNION SELECT row_key, label FROM newest_cells)
SELECT day AS as_of,
       CASE WHEN n_tags IS NULL THEN 'idle' WHEN n_answered = 0 THEN 'failed' ELSE 'done' END AS status,
       coalesce(n_tags, 0) AS n_tags,
       coalesce(n_answered, 0) AS n_answered,
       (SELECT count(DISTINCT row_key) FROM written WHERE day = nights.day) AS rows_written,
       (SELECT count(*) FROM written WHERE day = nights.day) AS cells_written,
       (SELECT count(*) FROM held WHERE starts_with(row_key, nights.day || '_')) AS stored_cells,
       CASE WHEN lookups.n_answered = 0 THEN n_tags ELSE 0 END AS open_tags
FROM nights LEFT JOIN lookups USING (day)
