SELECT day || '_' || name AS row_key, day::VARCHAR AS meta_date, name AS meta_tag, cells
FROM packed_answers
