WITH s_status AS (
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
)
SELECT id, line_id, line_name, status_severity, status_description, disruption_reason, disruption_category, _loaded_at, ingested_hour, ingested_date FROM stg
),
s_arrivals AS (
SELECT id, lower(trim(line_id, ' ')) AS line_id, lower(trim(station_id, ' ')) AS station_id,
    coalesce(station_name, 'Unknown Station') AS station_name, coalesce(destination_name, 'Unknown') AS destination_name,
    CAST(time_to_station AS INTEGER) AS time_to_station_seconds,
    CAST((CASE WHEN (60) = 0 THEN NULL ELSE sign(time_to_station) * ((2 * abs(time_to_station) * 10 + (60)) // (2 * (60))) / 10 END) AS DECIMAL(10,1)) AS time_to_station_minutes,
    expected_arrival, ingested_at AS _loaded_at, date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AS ingested_hour
FROM line_arrivals WHERE time_to_station > 0 AND line_id IS NOT NULL AND station_id IS NOT NULL
),
s_disruptions AS (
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
),
m_perf AS (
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
SELECT * FROM mart
),
m_trends AS (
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
SELECT * FROM mart
),
m_stations AS (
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
),
results AS (
SELECT 'line_status' AS model, 'not_null' AS test, 'id' AS "column", (SELECT count(*) FROM line_status WHERE id IS NULL) AS failures
UNION ALL SELECT 'line_status' AS model, 'not_null' AS test, 'line_id' AS "column", (SELECT count(*) FROM line_status WHERE line_id IS NULL) AS failures
UNION ALL SELECT 'line_status' AS model, 'not_null' AS test, 'status_severity' AS "column", (SELECT count(*) FROM line_status WHERE status_severity IS NULL) AS failures
UNION ALL SELECT 'line_status' AS model, 'not_null' AS test, 'ingested_at' AS "column", (SELECT count(*) FROM line_status WHERE ingested_at IS NULL) AS failures
UNION ALL SELECT 'line_status', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM line_status WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'line_arrivals' AS model, 'not_null' AS test, 'id' AS "column", (SELECT count(*) FROM line_arrivals WHERE id IS NULL) AS failures
UNION ALL SELECT 'line_arrivals' AS model, 'not_null' AS test, 'line_id' AS "column", (SELECT count(*) FROM line_arrivals WHERE line_id IS NULL) AS failures
UNION ALL SELECT 'line_arrivals' AS model, 'not_null' AS test, 'station_id' AS "column", (SELECT count(*) FROM line_arrivals WHERE station_id IS NULL) AS failures
UNION ALL SELECT 'line_arrivals' AS model, 'not_null' AS test, 'time_to_station' AS "column", (SELECT count(*) FROM line_arrivals WHERE time_to_station IS NULL) AS failures
UNION ALL SELECT 'line_arrivals', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM line_arrivals WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'station_disruptions' AS model, 'not_null' AS test, 'id' AS "column", (SELECT count(*) FROM station_disruptions WHERE id IS NULL) AS failures
UNION ALL SELECT 'station_disruptions' AS model, 'not_null' AS test, 'station_id' AS "column", (SELECT count(*) FROM station_disruptions WHERE station_id IS NULL) AS failures
UNION ALL SELECT 'station_disruptions', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM station_disruptions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'stg_line_status' AS model, 'not_null' AS test, 'id' AS "column", (SELECT count(*) FROM s_status WHERE id IS NULL) AS failures
UNION ALL SELECT 'stg_line_status', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM s_status WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'stg_line_status' AS model, 'not_null' AS test, 'status_severity' AS "column", (SELECT count(*) FROM s_status WHERE status_severity IS NULL) AS failures
UNION ALL SELECT 'stg_line_status', 'accepted_values', 'status_severity', (SELECT count(*) FROM s_status WHERE status_severity IS NOT NULL AND status_severity NOT IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20))
UNION ALL SELECT 'stg_line_status', 'severity_range', 'status_severity', (SELECT count(*) FROM s_status WHERE status_severity < 0 OR status_severity > 20)
UNION ALL SELECT 'stg_line_arrivals' AS model, 'not_null' AS test, 'id' AS "column", (SELECT count(*) FROM s_arrivals WHERE id IS NULL) AS failures
UNION ALL SELECT 'stg_line_arrivals', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM s_arrivals WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'stg_line_arrivals' AS model, 'not_null' AS test, 'time_to_station_seconds' AS "column", (SELECT count(*) FROM s_arrivals WHERE time_to_station_seconds IS NULL) AS failures
UNION ALL SELECT 'stg_line_arrivals', 'positive_wait', 'time_to_station_seconds', (SELECT count(*) FROM s_arrivals WHERE time_to_station_seconds <= 0)
UNION ALL SELECT 'stg_station_disruptions' AS model, 'not_null' AS test, 'id' AS "column", (SELECT count(*) FROM s_disruptions WHERE id IS NULL) AS failures
UNION ALL SELECT 'stg_station_disruptions', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM s_disruptions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'stg_station_disruptions' AS model, 'not_null' AS test, 'station_id' AS "column", (SELECT count(*) FROM s_disruptions WHERE station_id IS NULL) AS failures
UNION ALL SELECT 'mart_line_performance' AS model, 'not_null' AS test, 'line_id' AS "column", (SELECT count(*) FROM m_perf WHERE line_id IS NULL) AS failures
UNION ALL SELECT 'mart_line_performance' AS model, 'not_null' AS test, 'health_score' AS "column", (SELECT count(*) FROM m_perf WHERE health_score IS NULL) AS failures
UNION ALL SELECT 'mart_line_performance', 'accepted_values', 'service_status', (SELECT count(*) FROM m_perf WHERE service_status IS NOT NULL AND service_status NOT IN ('Good', 'Minor Issues', 'Severe Disruption', 'Suspended'))
UNION ALL SELECT 'mart_disruption_trends' AS model, 'not_null' AS test, 'trend_date' AS "column", (SELECT count(*) FROM m_trends WHERE trend_date IS NULL) AS failures
UNION ALL SELECT 'mart_disruption_trends' AS model, 'not_null' AS test, 'line_id' AS "column", (SELECT count(*) FROM m_trends WHERE line_id IS NULL) AS failures
UNION ALL SELECT 'mart_station_reliability' AS model, 'not_null' AS test, 'station_id' AS "column", (SELECT count(*) FROM m_stations WHERE station_id IS NULL) AS failures
UNION ALL SELECT 'mart_station_reliability', 'unique', 'station_id', (SELECT count(*) FROM (SELECT station_id FROM m_stations WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) > 1))
UNION ALL SELECT 'mart_station_reliability', 'accepted_values', 'reliability_grade', (SELECT count(*) FROM m_stations WHERE reliability_grade IS NOT NULL AND reliability_grade NOT IN ('Excellent', 'Good', 'Fair', 'Poor'))
)
SELECT model, test, "column", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM results
