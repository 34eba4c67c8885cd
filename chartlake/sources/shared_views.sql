-- Views of an export that the plain SQL statements share. The report day is 2024-01-29.
WITH
instants AS (
    SELECT text,
           try_cast(CASE WHEN regexp_matches(text, ':\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$') THEN text
                         ELSE text || '+00' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS instant
    FROM (
        SELECT fetch_time AS text FROM video_snapshots
        UNION SELECT published_at FROM video_snapshots
        UNION SELECT fetch_time FROM staged_snapshots
        UNION SELECT published_at FROM staged_snapshots
        UNION SELECT fetchtime FROM legacy_snapshots
        UNION SELECT fetch_time FROM category_snapshots
        UNION SELECT fetch_time FROM chart_pages
        UNION SELECT fetch_time FROM category_pages
    )
    WHERE regexp_matches(text, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
),
all_typed AS (
    SELECT s.* REPLACE (p.instant AS published_at, f.instant AS fetch_time,
                        partition_dt::DATE AS partition_dt)
    FROM (
        SELECT *, false AS staged FROM video_snapshots
        UNION ALL BY NAME SELECT *, true AS staged FROM staged_snapshots
    ) s
    LEFT JOIN instants p ON p.text = s.published_at
    LEFT JOIN instants f ON f.text = s.fetch_time
),
videos AS (SELECT * EXCLUDE (staged) FROM all_typed WHERE NOT staged),
week AS (SELECT * FROM videos WHERE partition_dt >= DATE '2024-01-22'),
categories AS (
    SELECT id, title, instant AS fetch_time, instant::DATE AS day
    FROM category_snapshots LEFT JOIN instants ON text = fetch_time
),
raw_tags AS (
    SELECT DISTINCT id, partition_dt::DATE AS partition_dt, category_id,
           unnest(string_split(tags, ';')) AS tag
    FROM video_snapshots
),
folded_tags AS (SELECT DISTINCT id, partition_dt, category_id, lower(tag) AS tag FROM raw_tags),
week_tag_stats AS (
    SELECT tag, count(DISTINCT id) AS counted, max(partition_dt) AS last_day
    FROM folded_tags WHERE partition_dt >= DATE '2024-01-22' GROUP BY tag
),
series_names AS (
    SELECT tag, safe_tag, lower(safe_tag) AS name
    FROM (
        SELECT tag,
               regexp_replace(replace(regexp_replace(replace(tag, chr(9), '__'), '[ \n]', '_', 'g'),
                                      '=', '-'), '[,;{}()]', '', 'g') AS safe_tag
        FROM (
            SELECT tag FROM raw_tags
            UNION SELECT tag FROM folded_tags
            UNION SELECT tag FROM tag_queue
            UNION SELECT keyword FROM interest_responses
        )
    )
),
requests AS (
    SELECT DISTINCT partition_dt, tag,
           (partition_dt - 6) || 'T00 ' || partition_dt || 'T23' AS timeframe
    FROM tag_queue WHERE partition_dt IS NOT NULL AND tag IS NOT NULL
),
answers AS (
    SELECT keyword AS tag, timeframe, try_cast(timeframe[15:24] AS DATE) AS day, attempt, points
    FROM interest_responses WHERE status = 200 AND attempt <= 6
    QUALIFY row_number() OVER (PARTITION BY keyword, timeframe ORDER BY response_id) = 1
),
answer_points AS (
    SELECT tag, day, point.ts AT TIME ZONE 'UTC' AS hour, point.interest AS interest
    FROM (
        SELECT tag, day, unnest(points) AS point
        FROM answers WHERE timeframe = (day - 6) || 'T00 ' || day || 'T23'
    )
    WHERE (point.ts AT TIME ZONE 'UTC')::DATE BETWEEN day - 6 AND day
),
packed_answers AS (
    SELECT day, name, tag,
           list({'label': strftime(hour, 'value:%Y-%m-%d_%H'), 'reading': interest::VARCHAR}
                ORDER BY hour) AS cells
    FROM answer_points JOIN series_names USING (tag)
    WHERE interest IS NOT NULL
    GROUP BY day, name, tag
    QUALIFY row_number() OVER (PARTITION BY day, name ORDER BY tag) = 1
),
put_cells AS (
    SELECT row_key, put_time, put_id, cell.label AS label, cell.reading AS reading
    FROM (SELECT *, unnest(cells) AS cell FROM trend_puts)
),
newest_cells AS (
    SELECT row_key, label, reading FROM put_cells
    QUALIFY row_number() OVER (PARTITION BY row_key, label ORDER BY put_time DESC, put_id DESC) = 1
),
newest_meta AS (
    SELECT row_key, meta.date AS meta_date, meta.tag AS meta_tag
    FROM trend_puts WHERE meta IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY put_time DESC, put_id DESC) = 1
),
hour_cells AS (
    SELECT row_key, try_strptime(label, 'value:%Y-%m-%d_%H') AS hour,
           CASE WHEN regexp_full_match(reading, '\d{1,3}') THEN reading::INT END AS interest
    FROM newest_cells
    WHERE regexp_full_match(label, 'value:\d{4}-\d\d-\d\d_\d\d') AND hour IS NOT NULL
),
dated_cells AS (
    SELECT try_cast(row_key[1:10] AS DATE) AS as_of, row_key[12:] AS tag, hour, interest
    FROM hour_cells WHERE regexp_matches(row_key, '^\d{4}-\d\d-\d\d_') AND as_of IS NOT NULL
),
page_elements AS (
    SELECT source, page_id, fetch_time, instant, payload,
           unnest(items) AS item, generate_subscripts(items, 1)::INT AS position
    FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN
                       CASE WHEN json_type(payload, '$.items') = 'ARRAY'
                            THEN json_extract(payload, '$.items[*]') END END AS items
        FROM (
            SELECT *, 'chart' AS source FROM chart_pages
            UNION ALL SELECT *, 'category' FROM category_pages
        )
    )
    JOIN instants ON text = fetch_time
    WHERE instant IS NOT NULL
),
chart_items AS (
    SELECT *, item ->> 'id' AS id,
           nullif(regexp_extract(item ->> '$.statistics.viewCount', '^\d{1,18}$'), '')::BIGINT AS view_count,
           nullif(regexp_extract(item ->> '$.statistics.likeCount', '^\d{1,18}$'), '')::BIGINT AS like_count,
           nullif(regexp_extract(item ->> '$.statistics.commentCount', '^\d{1,18}$'), '')::BIGINT AS comment_count
    FROM page_elements WHERE source = 'chart' AND (item ->> 'id') IS NOT NULL
)
