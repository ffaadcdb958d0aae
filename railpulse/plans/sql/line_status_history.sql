WITH snapshots AS (
    SELECT lower(trim(line_id, ' ')) AS line_id, ingested_at,
        array_to_string(list_sort(list(DISTINCT status_severity)), ',') AS status_severities
    FROM line_status WHERE line_id IS NOT NULL AND status_severity IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY 1, 2
),
changes AS (
    SELECT *, CASE WHEN status_severities = lag(status_severities) OVER (PARTITION BY line_id ORDER BY ingested_at) THEN 0 ELSE 1 END AS changed
    FROM snapshots
),
numbered AS (
    SELECT *, sum(changed) OVER (PARTITION BY line_id ORDER BY ingested_at) AS period FROM changes
),
periods AS (
    SELECT line_id, period, any_value(status_severities) AS status_severities, min(ingested_at) AS valid_from, count(*) AS polls
    FROM numbered GROUP BY line_id, period
)
SELECT line_id, status_severities, valid_from, lead(valid_from) OVER (PARTITION BY line_id ORDER BY valid_from) AS valid_to, polls
FROM periods
