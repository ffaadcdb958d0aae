WITH stg AS (
    SELECT
        lower(trim(station_id, ' ')) AS station_id,
        coalesce(station_name, 'Unknown Station') AS station_name,
        CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS disruption_date
    FROM station_disruptions
    WHERE station_id IS NOT NULL
),
daily AS (
    SELECT station_id, station_name, disruption_date, count(*) AS daily_disruptions
    FROM stg GROUP BY station_id, station_name, disruption_date
),
totals AS (
    SELECT station_id, station_name, count(DISTINCT disruption_date) AS days_with_disruptions,
        CAST(sum(daily_disruptions) AS BIGINT) AS total_disruptions, count(*) AS daily_rows,
        max(daily_disruptions) AS max_daily_disruptions
    FROM daily GROUP BY station_id, station_name
),
mart AS (
    SELECT station_id, station_name, days_with_disruptions, total_disruptions,
        CAST((CASE WHEN (daily_rows) = 0 THEN NULL ELSE sign(total_disruptions) * ((2 * abs(total_disruptions) * 100 + (daily_rows)) // (2 * (daily_rows))) / 100 END) AS DECIMAL(10,2)) AS avg_daily_disruptions,
        CAST(max_daily_disruptions AS BIGINT) AS max_daily_disruptions,
        CAST(rank() OVER (ORDER BY total_disruptions DESC) AS BIGINT) AS disruption_rank,
        CASE WHEN total_disruptions = 0 THEN 'Excellent' WHEN total_disruptions <= 5 THEN 'Good'
             WHEN total_disruptions <= 15 THEN 'Fair' ELSE 'Poor' END AS reliability_grade
    FROM totals
)
SELECT * FROM mart
