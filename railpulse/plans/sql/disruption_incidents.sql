WITH sightings AS (
    SELECT DISTINCT lower(trim(station_id, ' ')) AS station_id, coalesce(disruption_type, 'Unknown') AS disruption_type,
        coalesce(category, 'General') AS category, coalesce(description, '') AS description, ingested_at
    FROM station_disruptions WHERE station_id IS NOT NULL AND ingested_at IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN ingested_at - lag(ingested_at) OVER notice <= INTERVAL 24 HOURS THEN 0 ELSE 1 END AS starts
    FROM sightings
    WINDOW notice AS (PARTITION BY station_id, disruption_type, category, description ORDER BY ingested_at)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY station_id, disruption_type, category, description ORDER BY ingested_at) AS incident
    FROM marked
)
SELECT station_id, disruption_type, category, description, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
    count(*) AS polls
FROM numbered GROUP BY station_id, disruption_type, category, description, incident
