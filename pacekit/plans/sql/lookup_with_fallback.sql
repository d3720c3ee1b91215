-- Share for each holdout test row from the finest answering key: (hour, regime, weekday), (hour, regime), then (hour).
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
export_days AS (SELECT day, row_number() OVER (ORDER BY day DESC) AS r FROM (SELECT DISTINCT day FROM export)),
split AS (SELECT e.*, CASE WHEN d.r <= 30 THEN 'test' ELSE 'train' END AS role FROM export e JOIN export_days d ON d.day = e.day),
train AS (SELECT * FROM split WHERE role = 'train' AND cum_share IS NOT NULL),
l1 AS (SELECT hour, regime, weekday, median(cum_share) AS share FROM train GROUP BY hour, regime, weekday),
l2 AS (SELECT hour, regime, median(cum_share) AS share FROM train GROUP BY hour, regime),
l3 AS (SELECT hour, median(cum_share) AS share FROM train GROUP BY hour)
SELECT t.source, t.day, t.hour,
       CASE WHEN l1.share > 0 THEN l1.share WHEN l2.share > 0 THEN l2.share WHEN l3.share > 0 THEN l3.share END AS share,
       CASE WHEN l1.share > 0 THEN 'hour_regime_weekday' WHEN l2.share > 0 THEN 'hour_regime'
            WHEN l3.share > 0 THEN 'hour' ELSE 'none' END AS level
FROM split t
LEFT JOIN l1 ON l1.hour = t.hour AND l1.regime IS NOT DISTINCT FROM t.regime AND l1.weekday IS NOT DISTINCT FROM t.weekday
LEFT JOIN l2 ON l2.hour = t.hour AND l2.regime IS NOT DISTINCT FROM t.regime
LEFT JOIN l3 ON l3.hour = t.hour
WHERE t.role = 'test'
