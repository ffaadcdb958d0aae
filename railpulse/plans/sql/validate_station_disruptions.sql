WITH a AS (SELECT max(ingested_at) AS newest, count(*) FILTER (WHERE station_id IS NULL) AS null_ids,
    count(*) FILTER (WHERE ingested_at >= (SELECT max(ingested_at) FROM station_disruptions) - INTERVAL 35 MINUTE) AS n
    FROM station_disruptions)
SELECT newest IS NOT NULL AND null_ids = 0 AS valid, newest IS NOT NULL AS ingestion_ran_recently,
       null_ids = 0 AS no_null_station_ids, n AS row_count FROM a
