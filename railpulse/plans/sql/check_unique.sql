WITH stg AS (
    SELECT
        lower(trim(station_id, ' ')) AS station_id,
        coalesce(station_name, 'Unknown Station') AS station_name
    FROM station_disruptions
    WHERE station_id IS NOT NULL
),
mart AS (
    SELECT DISTINCT station_id, station_name FROM stg
)
SELECT station_id, count(*) AS occurrences FROM mart WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) > 1
