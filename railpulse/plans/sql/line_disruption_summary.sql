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
),
lagged AS (
    SELECT *,
        lag(s) OVER (PARTITION BY line_id ORDER BY trend_date ASC NULLS LAST, line_name ASC NULLS LAST) AS s0,
        lag(n) OVER (PARTITION BY line_id ORDER BY trend_date ASC NULLS LAST, line_name ASC NULLS LAST) AS n0
    FROM daily
),
mart AS (
    SELECT trend_date, line_id, line_name, n AS total_readings,
        CAST((CASE WHEN (n) = 0 THEN NULL ELSE sign(s) * ((2 * abs(s) * 100 + (n)) // (2 * (n))) / 100 END) AS DECIMAL(10,2)) AS avg_severity,
        peak_severity, disrupted_readings, unique_categories,
        CAST((CASE WHEN (n) = 0 THEN NULL ELSE sign((100 * disrupted_readings)) * ((2 * abs((100 * disrupted_readings)) * 10 + (n)) // (2 * (n))) / 10 END) AS DECIMAL(4,1)) AS disruption_rate_pct,
        CAST(s0 AS DOUBLE) / n0 AS prev_day_severity,
        CAST((CASE WHEN ((n * n0)) = 0 THEN NULL ELSE sign((s * n0 - s0 * n)) * ((2 * abs((s * n0 - s0 * n)) * 100 + ((n * n0))) // (2 * ((n * n0)))) / 100 END) AS DECIMAL(10,2)) AS severity_change
    FROM lagged
)
SELECT line_name, CAST(sum(disruption_rate_pct) AS DECIMAL(20,1)) AS total_disruption_rate, CAST(sum(CAST(avg_severity * 100 AS BIGINT)) AS DOUBLE) / (count(avg_severity) * 100) AS avg_severity, max(peak_severity) AS peak_severity FROM mart GROUP BY line_name
