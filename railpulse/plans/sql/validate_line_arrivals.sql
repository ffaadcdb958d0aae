WITH recent AS (SELECT * FROM line_arrivals WHERE ingested_at >= (SELECT max(ingested_at) FROM line_arrivals) - INTERVAL 5 MINUTE),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE time_to_station < 0) AS neg, count(DISTINCT line_id) AS lines FROM recent)
SELECT n > 0 AND neg = 0 AND lines >= 8 AS valid, n > 0 AS recent_rows_exist, neg = 0 AS no_negative_wait_times,
       lines >= 8 AS sufficient_line_coverage, n AS row_count FROM a
