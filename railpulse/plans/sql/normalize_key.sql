SELECT station_id, lower(trim(station_id, ' ')) AS normalized, count(*) AS rows FROM line_arrivals GROUP BY station_id
