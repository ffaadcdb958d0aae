WITH hourly AS (
    SELECT lower(trim(line_id, ' ')) AS line_id, date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AS ingested_hour,
        CAST(sum(status_severity) AS DOUBLE) / count(*) AS avg_severity
    FROM line_status WHERE line_id IS NOT NULL AND status_severity IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY ALL
),
usual AS (
    SELECT line_id, hour(ingested_hour) AS hour_of_day, avg(avg_severity) AS usual_severity, stddev_samp(avg_severity) AS spread
    FROM hourly GROUP BY ALL HAVING min(avg_severity) < max(avg_severity)
)
SELECT line_id, ingested_hour, avg_severity, usual_severity, (avg_severity - usual_severity) / spread AS deviation
FROM hourly JOIN usual USING (line_id) WHERE hour(ingested_hour) = hour_of_day AND abs((avg_severity - usual_severity) / spread) > 3
