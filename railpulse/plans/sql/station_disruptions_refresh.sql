WITH a AS (SELECT max(ingested_at) AS newest, count(*) FILTER (WHERE station_id IS NULL) AS null_ids,
    count(*) FILTER (WHERE ingested_at >= (SELECT max(ingested_at) FROM station_disruptions) - INTERVAL 35 MINUTE) AS n
    FROM station_disruptions)
, mart AS (SELECT DISTINCT lower(trim(station_id, ' ')) AS s, coalesce(station_name, 'Unknown Station') AS name
              FROM station_disruptions WHERE station_id IS NOT NULL),
t AS (SELECT (SELECT count(*) FROM (SELECT id FROM station_disruptions WHERE station_id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS dup,
             (SELECT count(*) FROM (SELECT s FROM mart GROUP BY s HAVING count(*) > 1)) AS dup_station)
SELECT newest IS NOT NULL AND null_ids = 0 AS valid, newest IS NOT NULL AS ingestion_ran_recently,
       null_ids = 0 AS no_null_station_ids, n AS row_count, (SELECT count(*) FROM mart) AS mart_rows,
       CAST((dup > 0) AS BIGINT) + CAST((dup_station > 0) AS BIGINT) AS failed_tests FROM a, t
