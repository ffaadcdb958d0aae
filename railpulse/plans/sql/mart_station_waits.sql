WITH next_waits AS (
    SELECT lower(trim(line_id, ' ')) AS line_id, lower(trim(station_id, ' ')) AS station_id, ingested_at,
        min(time_to_station) AS wait
    FROM line_arrivals
    WHERE time_to_station > 0 AND line_id IS NOT NULL AND station_id IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY ALL
)
SELECT line_id, station_id, CAST(hour(ingested_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, count(*) AS polls,
    CAST(sum(wait) AS DOUBLE) / count(*) AS avg_next_wait_seconds, max(wait) AS max_next_wait_seconds
FROM next_waits GROUP BY ALL
