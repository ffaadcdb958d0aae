SELECT s.id, s.station_id, coalesce(d.name, s.station_name) AS station_name, s.disruption_type, s.category, s.description, s.additional_info, s.ingested_at FROM station_disruptions s LEFT JOIN station_directory d ON lower(trim(s.station_id, ' ')) = lower(d.code)
