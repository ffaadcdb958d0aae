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
daily AS (
    SELECT ingested_date AS trend_date, line_id, line_name,
        sum(CAST(status_severity AS BIGINT)) AS s, count(*) AS n,
        max(status_severity) AS peak_severity,
        count(*) FILTER (WHERE status_severity > 6) AS disrupted_readings,
        count(DISTINCT disruption_category) AS unique_categories
    FROM stg GROUP BY ingested_date, line_id, line_name
)
SELECT line_id, line_name, CAST(sum(disrupted_readings) AS BIGINT) AS disrupted_readings,
    count(DISTINCT trend_date) AS days_observed
FROM daily
WHERE trend_date BETWEEN (SELECT max(trend_date) FROM daily) - INTERVAL 6 DAY AND (SELECT max(trend_date) FROM daily)
GROUP BY line_id, line_name
