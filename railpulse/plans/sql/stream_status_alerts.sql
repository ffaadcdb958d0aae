WITH snapshots AS (
    SELECT lower(trim(line_id, ' ')) AS line, ingested_at, min(id) AS arrival,
        array_to_string(list_sort(list(DISTINCT status_severity)), ',') AS severities
    FROM line_status WHERE line_id IS NOT NULL AND status_severity IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY ALL
),
news AS (
    SELECT * FROM snapshots
    QUALIFY coalesce(ingested_at > max(ingested_at) OVER (
        PARTITION BY line ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
),
compared AS (
    SELECT *, lag(severities) OVER (PARTITION BY line ORDER BY arrival) AS old_severities FROM news
)
SELECT line AS line_id, ingested_at, old_severities, severities AS new_severities
FROM compared WHERE old_severities <> severities
