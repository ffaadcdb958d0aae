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
recent AS (SELECT * FROM line_status WHERE ingested_at >= (SELECT max(ingested_at) FROM line_status) - INTERVAL 5 MINUTE),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE line_id IS NULL) AS null_ids,
             count(*) FILTER (WHERE status_severity IS NULL OR status_severity < 0 OR status_severity > 20) AS bad FROM recent)
, hourly AS (SELECT DISTINCT line_id, line_name, ingested_hour, ingested_date FROM stg),
t AS (SELECT (SELECT count(*) FROM (SELECT id FROM line_status WHERE line_id IS NOT NULL AND status_severity IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS dup,
             (SELECT count(*) FROM line_status WHERE line_id IS NOT NULL AND status_severity IS NOT NULL AND (status_severity < 0 OR status_severity > 20)) AS outside)
SELECT n > 0 AND null_ids = 0 AND bad = 0 AS valid, n > 0 AS recent_rows_exist, null_ids = 0 AS no_null_line_ids,
       bad = 0 AS severity_in_range, n AS row_count, (SELECT count(*) FROM hourly) AS mart_rows,
       CAST((dup > 0) AS BIGINT) + 2 * CAST((outside > 0) AS BIGINT) AS failed_tests FROM a, t
