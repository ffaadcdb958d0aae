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
SELECT CASE WHEN total_disruptions = 0 THEN 'Excellent' WHEN total_disruptions <= 5 THEN 'Good'
             WHEN total_disruptions <= 15 THEN 'Fair' ELSE 'Poor' END AS reliability_grade, count(*) AS stations
FROM totals GROUP BY 1
