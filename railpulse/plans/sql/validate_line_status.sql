WITH recent AS (SELECT * FROM line_status WHERE ingested_at >= (SELECT max(ingested_at) FROM line_status) - INTERVAL 5 MINUTE),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE line_id IS NULL) AS null_ids,
             count(*) FILTER (WHERE status_severity IS NULL OR status_severity < 0 OR status_severity > 20) AS bad FROM recent)
SELECT n > 0 AND null_ids = 0 AND bad = 0 AS valid, n > 0 AS recent_rows_exist, null_ids = 0 AS no_null_line_ids,
       bad = 0 AS severity_in_range, n AS row_count FROM a
