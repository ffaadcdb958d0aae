SELECT id, lower(trim(line_id, ' ')) AS line_id, lower(trim(station_id, ' ')) AS station_id,
    coalesce(station_name, 'Unknown Station') AS station_name, coalesce(destination_name, 'Unknown') AS destination_name,
    CAST(time_to_station AS INTEGER) AS time_to_station_seconds,
    CAST((CASE WHEN (60) = 0 THEN NULL ELSE sign(time_to_station) * ((2 * abs(time_to_station) * 10 + (60)) // (2 * (60))) / 10 END) AS DECIMAL(10,1)) AS time_to_station_minutes,
    expected_arrival, ingested_at AS _loaded_at, date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AS ingested_hour
FROM line_arrivals WHERE time_to_station > 0 AND line_id IS NOT NULL AND station_id IS NOT NULL
