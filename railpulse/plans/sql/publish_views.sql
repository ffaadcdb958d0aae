SELECT 'raw_line_status' AS view_name, count(*) AS row_count FROM line_status
UNION ALL SELECT 'raw_line_arrivals', count(*) FROM line_arrivals
UNION ALL SELECT 'raw_station_disruptions', count(*) FROM station_disruptions
UNION ALL SELECT 'stg_line_status', count(*) FROM line_status WHERE line_id IS NOT NULL AND status_severity IS NOT NULL
UNION ALL SELECT 'stg_line_arrivals', count(*) FROM line_arrivals WHERE time_to_station > 0 AND line_id IS NOT NULL AND station_id IS NOT NULL
UNION ALL SELECT 'stg_station_disruptions', count(*) FROM station_disruptions WHERE station_id IS NOT NULL
