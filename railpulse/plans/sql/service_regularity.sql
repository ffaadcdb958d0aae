WITH times AS (
    SELECT DISTINCT lower(trim(line_id, ' ')) AS line_id, lower(trim(station_id, ' ')) AS station_id, platform_name, ingested_at, time_to_station
    FROM line_arrivals
    WHERE time_to_station > 0 AND line_id IS NOT NULL AND station_id IS NOT NULL AND ingested_at IS NOT NULL AND platform_name <> ''
),
gaps AS (
    SELECT line_id, station_id, CAST(time_to_station AS BIGINT) - lag(time_to_station) OVER (
        PARTITION BY line_id, station_id, platform_name, ingested_at ORDER BY time_to_station) AS gap
    FROM times
)
SELECT line_id, station_id, count(*) AS gaps, sum(gap) / count(*) AS avg_gap_seconds,
    sum(gap * gap) / (2 * sum(gap)) AS expected_wait_seconds,
    (count(*) * sum(gap * gap) - sum(gap) * sum(gap)) / (2 * count(*) * sum(gap)) AS excess_wait_seconds
FROM gaps WHERE gap IS NOT NULL GROUP BY line_id, station_id
