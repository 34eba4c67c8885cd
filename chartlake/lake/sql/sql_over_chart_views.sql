SELECT default_audio_language AS language, count(*) AS n_rows, count(DISTINCT id) AS n_videos,
       max(coalesce(len(string_split(tags, ';')), 0))::INT AS max_tags,
       min(published_at) AS first_published
FROM all_typed
WHERE partition_dt BETWEEN DATE '2024-01-22' AND DATE '2024-01-31'
GROUP BY default_audio_language
