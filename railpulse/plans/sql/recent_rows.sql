SELECT id, line_id, status_severity, ingested_at FROM line_status
WHERE ingested_at >= (SELECT max(ingested_at) FROM line_status) - INTERVAL 5 MINUTE
