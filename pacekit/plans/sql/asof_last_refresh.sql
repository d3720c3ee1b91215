-- Every active source x Monday-Friday day with its latest refresh on or before the day.
WITH refresh AS (
    SELECT DISTINCT source, CAST(loaded_at AS DATE) AS rday FROM loads WHERE loader_id = 1 AND new_clients > 10000
),
days AS (
    SELECT s.source, CAST(d.day AS DATE) AS day
    FROM (SELECT DISTINCT source FROM source_registry WHERE active) s,
         generate_series(TIMESTAMP '2025-11-03', TIMESTAMP '2026-05-08', INTERVAL 1 DAY) AS d(day)
    WHERE isodow(d.day) <= 5
),
lab AS (
    SELECT days.*, (SELECT max(r.rday) FROM refresh r WHERE r.source = days.source AND r.rday <= days.day) AS last_refresh_day
    FROM days
)
SELECT source, day, last_refresh_day, CAST(date_diff('day', last_refresh_day, day) AS INTEGER) AS days_since_refresh FROM lab
