SELECT id FROM line_arrivals WHERE ingested_at IS NULL
