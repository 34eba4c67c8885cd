SELECT id, tag,
       array_to_string(list_filter(tag, lambda piece, i: list_position(tag, piece) = i), ' ') AS tags_new
FROM (SELECT id, string_split(lower(tags), ';') AS tag FROM week)
