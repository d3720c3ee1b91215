-- Each active source's latest refresh seen at 2026-05-08 14:30, its age and regime, and 'all'.
WITH seen AS (
    SELECT source, CAST(loaded_at AS DATE) AS d FROM loads
    WHERE loader_id = 1 AND new_clients > 10000 AND loaded_at <= TIMESTAMP '2026-05-08 14:30:00'
),
rows AS (
    SELECT s.source, (SELECT max(d) FROM seen WHERE seen.source = s.source) AS last_refresh_day
    FROM (SELECT DISTINCT source FROM source_registry WHERE active) s
    UNION ALL
    SELECT 'all', (SELECT max(d) FROM seen)
)
SELECT source, last_refresh_day,
       CAST(date_diff('day', last_refresh_day, DATE '2026-05-08') AS INTEGER) AS days_since_refresh,
       CASE WHEN date_diff('day', last_refresh_day, DATE '2026-05-08') BETWEEN 0 AND 5 THEN 'post_refresh'
            WHEN date_diff('day', last_refresh_day, DATE '2026-05-08') BETWEEN 6 AND 15 THEN 'absorption'
            ELSE 'steady' END AS regime
FROM rows
