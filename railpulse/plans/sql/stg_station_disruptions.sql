WITH stg AS (
    SELECT
        id,
        lower(trim(station_id, ' ')) AS station_id,
        coalesce(station_name, 'Unknown Station') AS station_name,
        coalesce(disruption_type, 'Unknown') AS disruption_type,
        coalesce(category, 'General') AS category,
        coalesce(description, '') AS description,
        ingested_at AS _loaded_at,
        CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS disruption_date,
        date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AS disruption_hour
    FROM station_disruptions
    WHERE station_id IS NOT NULL
)
SELECT * FROM stg
