SELECT tag, counted, last_day FROM week_tag_stats
