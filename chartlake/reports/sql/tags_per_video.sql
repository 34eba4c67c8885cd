SELECT DISTINCT id, coalesce(len(string_split(tags, ';')), 0)::INT AS number_of_tags FROM week
