SELECT page_id, position, id,
       item ->> '$.snippet.title' AS title,
       item ->> '$.snippet.publishedAt' AS published_at,
       item ->> '$.snippet.channelId' AS channel_id,
       item ->> '$.snippet.description' AS description,
       item ->> '$.snippet.channelTitle' AS channel_title,
       CASE WHEN json_type(item, '$.snippet.tags') = 'ARRAY'
            THEN coalesce(array_to_string(item ->> '$.snippet.tags[*]', ';'), '') END AS tags,
       item ->> '$.snippet.categoryId' AS category_id,
       item ->> '$.snippet.defaultAudioLanguage' AS default_audio_language,
       item ->> '$.status.publicStatsViewable' AS public_stats_viewable,
       view_count, like_count, comment_count, fetch_time, instant::DATE::VARCHAR AS partition_dt
FROM chart_items
