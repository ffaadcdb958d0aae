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
mart AS (
    SELECT line_id, line_name, ingested_hour, ingested_date,
        CAST(s AS DOUBLE) / n AS avg_severity, max_severity, min_severity,
        n AS status_readings, disrupted_readings, disruption_types,
        CAST(greatest(0, least(100, (CASE WHEN (n) = 0 THEN NULL ELSE sign((100 * n - 5 * s)) * ((2 * abs((100 * n - 5 * s)) * 10 + (n)) // (2 * (n))) / 10 END))) AS DECIMAL(4,1)) AS health_score,
        CAST((CASE WHEN (n) = 0 THEN NULL ELSE sign((100 * disrupted_readings)) * ((2 * abs((100 * disrupted_readings)) * 10 + (n)) // (2 * (n))) / 10 END) AS DECIMAL(4,1)) AS disruption_rate_pct,
        CASE WHEN (CASE WHEN (n) = 0 THEN NULL ELSE sign((100 * n - 5 * s)) * ((2 * abs((100 * n - 5 * s)) * 10 + (n)) // (2 * (n))) / 10 END) >= 80 THEN 'Good' WHEN (CASE WHEN (n) = 0 THEN NULL ELSE sign((100 * n - 5 * s)) * ((2 * abs((100 * n - 5 * s)) * 10 + (n)) // (2 * (n))) / 10 END) >= 50 THEN 'Minor Issues'
             WHEN (CASE WHEN (n) = 0 THEN NULL ELSE sign((100 * n - 5 * s)) * ((2 * abs((100 * n - 5 * s)) * 10 + (n)) // (2 * (n))) / 10 END) >= 20 THEN 'Severe Disruption' ELSE 'Suspended' END AS service_status
    FROM hourly
)
SELECT 'table' AS kind, 'line_status' AS name, CAST(NULL AS TIMESTAMP) AS hour, (SELECT count(*) FROM line_status) AS rows,
    CAST(NULL AS DECIMAL(4,1)) AS health_score, CAST(NULL AS VARCHAR) AS service_status
UNION ALL SELECT 'table', 'line_arrivals', NULL, (SELECT count(*) FROM line_arrivals), NULL, NULL
UNION ALL SELECT 'table', 'station_disruptions', NULL, (SELECT count(*) FROM station_disruptions), NULL, NULL
UNION ALL SELECT 'score', line_id, ingested_hour, NULL, health_score, service_status FROM mart
