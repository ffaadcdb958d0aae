WITH bound AS (SELECT greatest((SELECT max(ingested_at) FROM line_status), (SELECT max(ingested_at) FROM line_arrivals),
                                (SELECT max(ingested_at) FROM station_disruptions)) - INTERVAL 90 DAY AS b)
SELECT 'line_status' AS table_name, count(*) FILTER (WHERE ingested_at IS NULL OR ingested_at >= (SELECT b FROM bound)) AS rows_kept,
       count(*) FILTER (WHERE ingested_at < (SELECT b FROM bound)) AS rows_removed FROM line_status
UNION ALL SELECT 'line_arrivals', count(*) FILTER (WHERE ingested_at IS NULL OR ingested_at >= (SELECT b FROM bound)),
       count(*) FILTER (WHERE ingested_at < (SELECT b FROM bound)) FROM line_arrivals
UNION ALL SELECT 'station_disruptions', count(*) FILTER (WHERE ingested_at IS NULL OR ingested_at >= (SELECT b FROM bound)),
       count(*) FILTER (WHERE ingested_at < (SELECT b FROM bound)) FROM station_disruptions
