WITH stg AS (
    SELECT
        id,
        lower(trim(line_id, ' ')) AS line_id,
        array_to_string(list_transform(
            regexp_extract_all(line_name, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'),
            lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{Nd}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END
        ), '') AS line_name,
        CAST(status_severity AS INTEGER) AS status_severity,
        coalesce(status_severity_description, 'Unknown') AS status_description,
        coalesce(reason, '') AS disruption_reason,
        coalesce(disruption_category, 'None') AS disruption_category,
        ingested_at AS _loaded_at,
        date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AS ingested_hour,
        CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingested_date
    FROM line_status
    WHERE line_id IS NOT NULL AND status_severity IS NOT NULL
),
hourly AS (
    SELECT line_id, line_name, ingested_hour, ingested_date,
        sum(CAST(status_severity AS BIGINT)) AS s, count(*) AS n,
        max(status_severity) AS max_severity, min(status_severity) AS min_severity,
        count(*) FILTER (WHERE status_severity > 6) AS disrupted_readings,
        count(DISTINCT disruption_category) AS disruption_types
    FROM stg GROUP BY line_id, line_name, ingested_hour, ingested_date
),
daily AS (
    SELECT ingested_date AS trend_date, line_id, line_name,
        sum(CAST(status_severity AS BIGINT)) AS s, count(*) AS n,
        max(status_severity) AS peak_severity,
        count(*) FILTER (WHERE status_severity > 6) AS disrupted_readings,
        count(DISTINCT disruption_category) AS unique_categories
    FROM stg GROUP BY ingested_date, line_id, line_name
),
sd AS (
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
SELECT 'mart_line_performance' AS mart, (SELECT count(*) FROM hourly) AS rows_written
UNION ALL SELECT 'mart_disruption_trends', (SELECT count(*) FROM daily)
UNION ALL SELECT 'mart_station_reliability', (SELECT count(*) FROM (SELECT DISTINCT station_id, station_name FROM sd))
