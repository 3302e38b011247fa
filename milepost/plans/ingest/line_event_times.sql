SELECT line_id, time_s, make_timestamp(time_s::BIGINT * 1000000) AS event_time FROM lines
