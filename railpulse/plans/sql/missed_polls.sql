WITH slots AS (
    SELECT DISTINCT 'line_status' AS table_name, 900 AS width, epoch_us(ingested_at) // 900000000 AS slot FROM line_status WHERE ingested_at IS NOT NULL
    UNION
    SELECT DISTINCT 'line_arrivals', 900, epoch_us(ingested_at) // 900000000 FROM line_arrivals WHERE ingested_at IS NOT NULL
    UNION
    SELECT DISTINCT 'station_disruptions', 1800, epoch_us(ingested_at) // 1800000000 FROM station_disruptions WHERE ingested_at IS NOT NULL
),
steps AS (
    SELECT *, lag(slot) OVER (PARTITION BY table_name ORDER BY slot) AS before FROM slots
)
SELECT table_name, make_timestamp((before + 1) * width * 1000000) AS first_missed,
    make_timestamp((slot - 1) * width * 1000000) AS last_missed, slot - before - 1 AS missed_polls
FROM steps WHERE slot - before > 1
