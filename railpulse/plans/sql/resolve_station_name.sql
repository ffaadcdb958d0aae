SELECT s.id, s.station_id, coalesce(d.name, s.station_name) AS resolved_name FROM station_disruptions s LEFT JOIN station_directory d ON upper(s.station_id) = d.code
