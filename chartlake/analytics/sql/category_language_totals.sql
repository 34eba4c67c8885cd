SELECT ['both', 'category', 'language', 'total'][grouping(category_id, language) + 1] AS level,
       category_id, language, count(*) AS n_videos, sum(peak_views)::BIGINT AS views,
       (sum(likes) FILTER (peak_views > 0))::DOUBLE
           / sum(peak_views) FILTER (peak_views > 0 AND likes IS NOT NULL) AS like_rate
FROM (
    SELECT min(category_id) AS category_id, min(lower(default_audio_language)) AS language,
           max(view_count) AS peak_views, max(like_count) AS likes
    FROM week GROUP BY id
)
GROUP BY CUBE (category_id, language)
