SELECT * REPLACE (string_split(tags, ';') AS tags) FROM videos
