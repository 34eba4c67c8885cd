SELECT tag, counted FROM week_tag_stats ORDER BY counted DESC, tag LIMIT 10
