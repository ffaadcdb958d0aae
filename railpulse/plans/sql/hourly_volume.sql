SELECT date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AS hour, count(*) AS row_count FROM line_status GROUP BY 1 ORDER BY 1
