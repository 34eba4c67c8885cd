SELECT name AS series_name, count(DISTINCT tag) AS n_spellings,
       list_sort(list(DISTINCT tag)) AS spellings, min(tag) AS kept_tag, count(DISTINCT id) AS n_videos
FROM raw_tags JOIN series_names USING (tag)
GROUP BY name
HAVING count(DISTINCT tag) > 1
