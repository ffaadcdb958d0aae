WITH snapshots AS (
    SELECT lower(trim(line_id, ' ')) AS line_id, ingested_at,
        array_to_string(list_sort(list(DISTINCT status_severity)), ',') AS status_severities
    FROM line_status WHERE line_id IS NOT NULL AND status_severity IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY 1, 2
),
waits AS (
    SELECT lower(trim(line_id, ' ')) AS line_id, lower(trim(station_id, ' ')) AS station_id, ingested_at, min(time_to_station) AS wait
    FROM line_arrivals
    WHERE time_to_station > 0 AND line_id IS NOT NULL AND station_id IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT w.line_id, s.status_severities, count(*) AS waits, sum(w.wait) / count(*) AS avg_wait_seconds
FROM waits w ASOF JOIN snapshots s ON w.line_id = s.line_id AND w.ingested_at >= s.ingested_at
GROUP BY 1, 2
