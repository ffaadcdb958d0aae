WITH stg AS (
    SELECT
        lower(trim(station_id, ' ')) AS station_id,
        coalesce(station_name, 'Unknown Station') AS station_name
    FROM station_disruptions
    WHERE station_id IS NOT NULL
),
totals AS (
    SELECT station_id, station_name, count(*) AS total_disruptions FROM stg GROUP BY station_id, station_name
)
SELECT station_id, station_name, total_disruptions,
    CAST(rank() OVER (ORDER BY total_disruptions DESC) AS BIGINT) AS disruption_rank
FROM totals
