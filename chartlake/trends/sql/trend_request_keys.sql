SELECT partition_dt, tag, timeframe, safe_tag, partition_dt || '_' || name AS row_key,
       'value:' || (partition_dt - 6) || '_00' AS first_label,
       'value:' || partition_dt || '_23' AS last_label
FROM requests JOIN series_names USING (tag)
