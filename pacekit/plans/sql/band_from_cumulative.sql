-- Each export row's own count from the running total, with falling totals flagged.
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
diffs AS (
    SELECT source, day, hour, cum_count,
           CASE WHEN lag(1) OVER w IS NULL THEN cum_count ELSE cum_count - lag(cum_count) OVER w END AS d
    FROM export
    WINDOW w AS (PARTITION BY source, day ORDER BY hour)
)
SELECT source, day, hour, cum_count,
       CAST(CASE WHEN d < 0 THEN 0 ELSE d END AS BIGINT) AS band_count,
       COALESCE(d < 0, false) AS raw_negative
FROM diffs
