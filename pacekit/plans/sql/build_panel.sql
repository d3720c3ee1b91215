-- Dense hourly panel over 2025-11-03..2026-05-08: active source x Monday-Friday x hours 8..19.
WITH rules AS (
    SELECT field, match, pattern FROM exclusion_rules WHERE active
),
ag AS (
    SELECT source, agent_id,
           upper(regexp_replace(agent_name, '^\s+|\s+$', '', 'g')) AS nm,
           upper(regexp_replace(agent_login, '^\s+|\s+$', '', 'g')) AS lg
    FROM agents
),
kept AS (
    SELECT DISTINCT source, agent_id FROM ag
    WHERE nm IS NOT NULL AND lg IS NOT NULL
      AND NOT EXISTS (
          SELECT 1 FROM rules r
          WHERE (r.field = 'name' AND ((r.match = 'equals' AND nm = r.pattern)
                                    OR (r.match = 'prefix' AND starts_with(nm, r.pattern))))
             OR (r.field = 'login' AND ((r.match = 'equals' AND lg = r.pattern)
                                     OR (r.match = 'prefix' AND starts_with(lg, r.pattern)))))
),
counted AS (
    SELECT a.source, CAST(a.issued_at AS DATE) AS day, CAST(hour(a.issued_at) AS INTEGER) AS hour, a.agreement_id
    FROM agreements a
    WHERE a.issued_at >= TIMESTAMP '2025-11-03 00:00:00' AND a.issued_at < TIMESTAMP '2026-05-09 00:00:00'
      AND a.status IN (1, 3, 12) AND a.installment = 0 AND hour(a.issued_at) BETWEEN 8 AND 19
      AND EXISTS (SELECT 1 FROM kept k WHERE k.source = a.source AND k.agent_id = a.agent_id)
),
counts AS (
    SELECT source, day, hour, count(DISTINCT agreement_id) AS n FROM counted GROUP BY source, day, hour
),
refresh AS (
    SELECT DISTINCT source, CAST(loaded_at AS DATE) AS rday
    FROM loads WHERE loader_id = 1 AND new_clients > 10000
),
days AS (
    SELECT s.source, CAST(d.day AS DATE) AS day
    FROM (SELECT DISTINCT source FROM source_registry WHERE active) s,
         generate_series(TIMESTAMP '2025-11-03', TIMESTAMP '2026-05-08', INTERVAL 1 DAY) AS d(day)
    WHERE isodow(d.day) <= 5
),
grid AS (
    SELECT d.source, d.day, CAST(h.range AS INTEGER) AS hour FROM days d, range(8, 20) h
),
z AS (
    SELECT g.source, g.day, g.hour, COALESCE(c.n, 0) AS band
    FROM grid g LEFT JOIN counts c ON c.source = g.source AND c.day = g.day AND c.hour = g.hour
),
acc AS (
    SELECT *, sum(band) OVER (PARTITION BY source, day) AS day_total,
           sum(band) OVER (PARTITION BY source, day ORDER BY hour
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_count
    FROM z
),
lab AS (
    SELECT acc.*, (SELECT max(r.rday) FROM refresh r WHERE r.source = acc.source AND r.rday <= acc.day) AS last_refresh_day
    FROM acc
)
SELECT source, day, hour, CAST(isodow(day) + 1 AS INTEGER) AS weekday,
       CAST(day_total AS BIGINT) AS day_total, CAST(cum_count AS BIGINT) AS cum_count,
       CASE WHEN day_total = 0 THEN 0.0 ELSE cum_count / day_total END AS cum_share,
       last_refresh_day,
       CAST(date_diff('day', last_refresh_day, day) AS INTEGER) AS days_since_refresh,
       CASE WHEN date_diff('day', last_refresh_day, day) BETWEEN 0 AND 5 THEN 'post_refresh'
            WHEN date_diff('day', last_refresh_day, day) BETWEEN 6 AND 15 THEN 'absorption'
            ELSE 'steady' END AS regime
FROM lab
