SELECT ingested_at, count(*) AS rows_appended FROM line_status GROUP BY ingested_at
