SELECT id, line_id, station_id, time_to_station FROM line_arrivals WHERE time_to_station >= 0
