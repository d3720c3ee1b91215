-- Target and seven features of the hourly model per export panel row with a running total and weekday.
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
kept AS (SELECT * FROM export WHERE cum_count IS NOT NULL AND weekday IS NOT NULL),
banded AS (
    SELECT *,
           CASE WHEN lag(1) OVER w IS NULL THEN cum_count ELSE greatest(cum_count - lag(cum_count) OVER w, 0) END AS band,
           coalesce(lag(cum_count) OVER w, 0) AS lagged
    FROM kept
    WINDOW w AS (PARTITION BY source, day ORDER BY hour)
),
early AS (
    SELECT *, sum(CASE WHEN hour IN (8, 9) THEN band ELSE 0 END) OVER (PARTITION BY source, day) AS early_sum FROM banded
),
feat_days AS (SELECT day, CAST(row_number() OVER (ORDER BY day) - 1 AS INTEGER) AS day_idx FROM (SELECT DISTINCT day FROM kept)),
features AS (
    SELECT e.source, e.day, e.hour, d.day_idx, e.regime,
           CAST(e.band AS BIGINT) AS band_count,
           CAST(coalesce(e.days_since_refresh, 30) AS INTEGER) AS days_since_refresh,
           sin(2 * pi() * (e.weekday - 2) / 5) AS weekday_sin,
           cos(2 * pi() * (e.weekday - 2) / 5) AS weekday_cos,
           CAST(e.lagged AS BIGINT) AS cum_lag,
           CAST(coalesce(e.source = 'legacy_00', false) AS INTEGER) AS source_flag,
           CAST(CASE WHEN e.hour < 10 THEN 0 ELSE coalesce(e.early_sum, 0) END AS BIGINT) AS early_total,
           e.cum_count, e.weekday
    FROM early e JOIN feat_days d ON d.day = e.day
)
SELECT source, day, hour, day_idx, regime, band_count, days_since_refresh, weekday_sin, weekday_cos,
       cum_lag, source_flag, early_total
FROM features
