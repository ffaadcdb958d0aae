SELECT id, coalesce(station_name, 'Unknown Station') AS station_name, coalesce(disruption_type, 'Unknown') AS disruption_type, coalesce(category, 'General') AS category, coalesce(description, '') AS description FROM station_disruptions
