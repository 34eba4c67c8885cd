SELECT page_id, position, item ->> 'id' AS id, item ->> '$.snippet.title' AS title,
       item ->> '$.snippet.assignable' AS assignable, item ->> '$.snippet.channelId' AS channel_id,
       fetch_time
FROM page_elements
WHERE source = 'category' AND (item ->> 'id') IS NOT NULL
