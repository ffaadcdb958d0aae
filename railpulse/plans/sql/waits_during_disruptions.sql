WITH disrupted AS (
    SELECT DISTINCT lower(trim(station_id, ' ')) AS station_id, date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AS hour
    FROM station_disruptions WHERE station_id IS NOT NULL AND ingested_at IS NOT NULL
),
arrivals AS (
    SELECT lower(trim(station_id, ' ')) AS station_id, date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AS hour, time_to_station
    FROM line_arrivals
    WHERE time_to_station > 0 AND line_id IS NOT NULL AND station_id IS NOT NULL AND ingested_at IS NOT NULL
),
judged AS (
    SELECT a.*, EXISTS (SELECT 1 FROM disrupted d WHERE d.station_id = a.station_id AND d.hour = a.hour) AS disrupted
    FROM arrivals a WHERE a.hour IN (SELECT hour FROM disrupted)
)
SELECT station_id, count(*) FILTER (WHERE disrupted) AS disrupted_arrivals, count(*) FILTER (WHERE NOT disrupted) AS clear_arrivals,
    avg(time_to_station) FILTER (WHERE disrupted) AS avg_wait_disrupted,
    avg(time_to_station) FILTER (WHERE NOT disrupted) AS avg_wait_clear
FROM judged GROUP BY station_id
