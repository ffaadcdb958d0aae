SELECT id, date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AS ingested_hour, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingested_date, CAST(hour(ingested_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day FROM line_status
