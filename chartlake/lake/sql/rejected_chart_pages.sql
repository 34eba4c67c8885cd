SELECT page_id, fetch_time,
       CASE WHEN coalesce(payload, '') = '' THEN 'no_payload'
            WHEN NOT json_valid(payload) THEN 'invalid_json'
            WHEN json_type(payload) <> 'OBJECT' THEN 'invalid_json'
            WHEN json_type(payload, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items'
            WHEN instant IS NULL THEN 'bad_fetch_time' END AS reason
FROM chart_pages LEFT JOIN instants ON text = fetch_time
WHERE reason IS NOT NULL
