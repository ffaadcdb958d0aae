SELECT id, CAST(time_to_station AS INTEGER) AS time_to_station_seconds FROM line_arrivals WHERE time_to_station > 0 AND line_id IS NOT NULL AND station_id IS NOT NULL AND time_to_station <= 0
