-- Runs of Monday-Friday days without any agreement of an active source, from the day it was taken on.
WITH days AS (
    SELECT DISTINCT r.source, CAST(d.day AS DATE) AS day
    FROM source_registry r, generate_series(TIMESTAMP '2025-11-03', TIMESTAMP '2026-05-08', INTERVAL 1 DAY) AS d(day)
    WHERE r.active AND isodow(d.day) <= 5 AND (r.onboarded_on IS NULL OR d.day >= r.onboarded_on)
),
delivered AS (SELECT DISTINCT source, CAST(issued_at AS DATE) AS day FROM agreements),
silent AS (
    SELECT source, day,
           date_diff('day', DATE '2025-11-03', day) // 7 * 5 + isodow(day) - row_number() OVER (PARTITION BY source ORDER BY day) AS run
    FROM days ANTI JOIN delivered USING (source, day)
)
SELECT source, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days, max(day) = DATE '2026-05-08' AS still_open
FROM silent GROUP BY source, run
