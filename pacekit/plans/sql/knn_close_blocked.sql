-- Day close as the median day total of the brute-force 10 nearest train rows in the same (hour, regime), else the share projection.
WITH cleaned AS (
    SELECT file_name, line_no,
           regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r+$', '') AS text
    FROM panel_lines
),
fields AS (
    SELECT file_name, line_no, string_split(text, ';') AS f FROM cleaned WHERE text <> ''
),
typed AS (
    SELECT file_name, line_no, len(f) AS n_fields,
           CASE WHEN f[1] IN ('NULL', '') THEN NULL ELSE f[1] END AS source,
           CAST(try_strptime(CASE WHEN f[2] IN ('NULL', '') THEN NULL ELSE f[2] END, '%Y-%m-%d') AS DATE) AS day,
           TRY_CAST(CASE WHEN f[3] IN ('NULL', '') THEN NULL ELSE f[3] END AS INTEGER) AS hour,
           TRY_CAST(CASE WHEN f[4] IN ('NULL', '') THEN NULL ELSE f[4] END AS INTEGER) AS weekday,
           TRY_CAST(CASE WHEN f[5] IN ('NULL', '') THEN NULL ELSE f[5] END AS BIGINT) AS day_total,
           TRY_CAST(CASE WHEN f[6] IN ('NULL', '') THEN NULL ELSE f[6] END AS BIGINT) AS cum_count,
           TRY_CAST(replace(CASE WHEN f[7] IN ('NULL', '') THEN NULL ELSE f[7] END, ',', '.') AS DOUBLE) AS cum_share,
           CAST(try_strptime(CASE WHEN f[8] IN ('NULL', '') THEN NULL ELSE f[8] END, '%Y-%m-%d') AS DATE) AS last_refresh_day,
           TRY_CAST(CASE WHEN f[9] IN ('NULL', '') THEN NULL ELSE f[9] END AS INTEGER) AS days_since_refresh,
           CASE WHEN f[10] IN ('NULL', '') THEN NULL ELSE f[10] END AS regime
    FROM fields
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source, day, hour ORDER BY file_name, line_no) AS rn
    FROM typed WHERE n_fields = 10 AND day IS NOT NULL AND hour IS NOT NULL
),
export AS (
    SELECT source, day, hour, weekday, day_total, cum_count, cum_share, last_refresh_day, days_since_refresh, regime
    FROM ranked WHERE rn = 1
),
head_days AS (SELECT day, row_number() OVER (ORDER BY day) - 1 AS i, count(*) OVER () AS n FROM (SELECT DISTINCT day FROM export)),
head AS (
    SELECT e.source, e.day, e.hour, e.regime, e.cum_count, e.day_total, e.cum_share,
           CAST(coalesce(e.days_since_refresh, 30) AS INTEGER) AS dsr,
           CASE WHEN d.i < 100 THEN 'train' WHEN d.i >= d.n - 30 THEN 'test' END AS role
    FROM export e JOIN head_days d ON d.day = e.day
),
bounds AS (
    SELECT CAST(min(dsr) AS DOUBLE) AS lo_d, CAST(max(dsr) AS DOUBLE) AS hi_d,
           CAST(min(cum_count) AS DOUBLE) AS lo_c, CAST(max(cum_count) AS DOUBLE) AS hi_c
    FROM head WHERE role = 'train'
),
mm AS (
    SELECT h.*,
           CASE WHEN h.dsr IS NULL THEN NULL WHEN hi_d = lo_d THEN 0.0
                ELSE least(greatest((h.dsr - lo_d) / (hi_d - lo_d), 0.0), 1.0) END AS d_mm,
           CASE WHEN h.cum_count IS NULL THEN NULL WHEN hi_c = lo_c THEN 0.0
                ELSE least(greatest((h.cum_count - lo_c) / (hi_c - lo_c), 0.0), 1.0) END AS c_mm,
           (CAST(h.hour AS DOUBLE) - 8.0) / 11.0 AS h_fx
    FROM head h, bounds
),
q AS (SELECT * FROM mm WHERE role = 'test' AND d_mm IS NOT NULL AND c_mm IS NOT NULL),
t AS (SELECT * FROM mm WHERE role = 'train' AND d_mm IS NOT NULL AND c_mm IS NOT NULL),
sizes AS (SELECT hour, regime, count(*) AS block_size FROM t GROUP BY hour, regime),
pairs AS (
    SELECT q.source AS q_source, q.day AS q_day, q.hour AS q_hour, q.regime AS b_regime,
           t.source AS t_source, t.day AS t_day, t.hour AS t_hour, t.day_total AS t_total,
           round((q.d_mm - t.d_mm) * (q.d_mm - t.d_mm) + (q.c_mm - t.c_mm) * (q.c_mm - t.c_mm), 9) AS d2
    FROM q JOIN t ON t.hour = q.hour AND t.regime IS NOT DISTINCT FROM q.regime
),
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY q_source, q_day, q_hour ORDER BY d2, t_source, t_day, t_hour) AS rank FROM pairs
),
knn AS (
    SELECT n.q_source, n.q_day, n.q_hour, median(n.t_total) AS pred, max(s.block_size) AS block_size
    FROM nearest n JOIN sizes s ON s.hour = n.q_hour AND s.regime IS NOT DISTINCT FROM n.b_regime
    WHERE n.rank <= 10
    GROUP BY n.q_source, n.q_day, n.q_hour
),
shares AS (SELECT hour, regime, median(cum_share) AS share FROM head WHERE role = 'train' AND cum_share IS NOT NULL GROUP BY hour, regime)
SELECT h.source, h.day, h.hour, h.day_total AS actual,
       CASE WHEN coalesce(k.block_size, 0) >= 10 THEN k.pred WHEN s.share > 0 THEN h.cum_count / s.share END AS pred,
       CASE WHEN coalesce(k.block_size, 0) >= 10 THEN 'knn' ELSE 'fallback' END AS method
FROM head h
LEFT JOIN knn k ON k.q_source IS NOT DISTINCT FROM h.source AND k.q_day = h.day AND k.q_hour = h.hour
LEFT JOIN shares s ON s.hour = h.hour AND s.regime IS NOT DISTINCT FROM h.regime
WHERE h.role = 'test'
