SELECT partition_dt, tag FROM requests ANTI JOIN answers USING (tag, timeframe)
