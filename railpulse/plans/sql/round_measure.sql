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
),
daily AS (
    SELECT station_id, station_name, disruption_date, count(*) AS daily_disruptions,
        count(DISTINCT disruption_type) AS disruption_types, count(DISTINCT category) AS categories
    FROM stg GROUP BY station_id, station_name, disruption_date
),
totals AS (
    SELECT station_id, station_name, count(DISTINCT disruption_date) AS days_with_disruptions,
        CAST(sum(daily_disruptions) AS BIGINT) AS total_disruptions, count(*) AS daily_rows,
        max(daily_disruptions) AS max_daily_disruptions
    FROM daily GROUP BY station_id, station_name
)
SELECT station_id, station_name, total_disruptions AS total, daily_rows AS days, CAST((CASE WHEN (daily_rows) = 0 THEN NULL ELSE sign(total_disruptions) * ((2 * abs(total_disruptions) * 100 + (daily_rows)) // (2 * (daily_rows))) / 100 END) AS DECIMAL(10,2)) AS avg_daily_disruptions FROM totals
