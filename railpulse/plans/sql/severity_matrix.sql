WITH stg AS (
    SELECT
        lower(trim(line_id, ' ')) AS line_id,
        array_to_string(list_transform(
            regexp_extract_all(line_name, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'),
            lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{Nd}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END
        ), '') AS line_name,
        status_severity,
        date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AS ingested_hour
    FROM line_status
    WHERE line_id IS NOT NULL AND status_severity IS NOT NULL AND ingested_at IS NOT NULL
),
hourly AS (
    SELECT line_id, line_name, ingested_hour, avg(status_severity) AS avg_severity
    FROM stg GROUP BY line_id, line_name, ingested_hour
),
heatmap AS (
    SELECT line_name, hour(ingested_hour) AS hour_of_day, avg(avg_severity) AS mean_severity
    FROM hourly GROUP BY line_name, hour(ingested_hour)
)
SELECT line_name,
    avg(mean_severity) FILTER (WHERE hour_of_day = 0) AS "0",
    avg(mean_severity) FILTER (WHERE hour_of_day = 1) AS "1",
    avg(mean_severity) FILTER (WHERE hour_of_day = 2) AS "2",
    avg(mean_severity) FILTER (WHERE hour_of_day = 3) AS "3",
    avg(mean_severity) FILTER (WHERE hour_of_day = 4) AS "4",
    avg(mean_severity) FILTER (WHERE hour_of_day = 5) AS "5",
    avg(mean_severity) FILTER (WHERE hour_of_day = 6) AS "6",
    avg(mean_severity) FILTER (WHERE hour_of_day = 7) AS "7",
    avg(mean_severity) FILTER (WHERE hour_of_day = 8) AS "8",
    avg(mean_severity) FILTER (WHERE hour_of_day = 9) AS "9",
    avg(mean_severity) FILTER (WHERE hour_of_day = 10) AS "10",
    avg(mean_severity) FILTER (WHERE hour_of_day = 11) AS "11",
    avg(mean_severity) FILTER (WHERE hour_of_day = 12) AS "12",
    avg(mean_severity) FILTER (WHERE hour_of_day = 13) AS "13",
    avg(mean_severity) FILTER (WHERE hour_of_day = 14) AS "14",
    avg(mean_severity) FILTER (WHERE hour_of_day = 15) AS "15",
    avg(mean_severity) FILTER (WHERE hour_of_day = 16) AS "16",
    avg(mean_severity) FILTER (WHERE hour_of_day = 17) AS "17",
    avg(mean_severity) FILTER (WHERE hour_of_day = 18) AS "18",
    avg(mean_severity) FILTER (WHERE hour_of_day = 19) AS "19",
    avg(mean_severity) FILTER (WHERE hour_of_day = 20) AS "20",
    avg(mean_severity) FILTER (WHERE hour_of_day = 21) AS "21",
    avg(mean_severity) FILTER (WHERE hour_of_day = 22) AS "22",
    avg(mean_severity) FILTER (WHERE hour_of_day = 23) AS "23"
FROM heatmap GROUP BY line_name
