-- Data checks on the export panel: falling totals, missing refresh days, uncovered lookup cells, thin cells, weekend rows, stray hours.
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
diffs AS (
    SELECT *, CASE WHEN lag(1) OVER w IS NULL THEN cum_count ELSE cum_count - lag(cum_count) OVER w END AS d
    FROM split
    WINDOW w AS (PARTITION BY source, day ORDER BY hour)
),
train_cells AS (SELECT DISTINCT hour, regime FROM split WHERE role = 'train'),
flagged AS (
    SELECT t.*, EXISTS (SELECT 1 FROM train_cells c WHERE c.hour IS NOT DISTINCT FROM t.hour AND c.regime IS NOT DISTINCT FROM t.regime) AS covered
    FROM diffs t
),
stats AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE d < 0) AS negative_increment,
           count(*) FILTER (WHERE last_refresh_day IS NULL) AS null_refresh,
           count(*) FILTER (WHERE role = 'test' AND NOT covered) AS uncovered_two_key,
           count(*) FILTER (WHERE isodow(day) IN (6, 7)) AS weekend_rows,
           count(*) FILTER (WHERE NOT (hour BETWEEN 8 AND 19)) AS hour_out_of_range
    FROM flagged
),
cells AS (SELECT hour, regime, weekday, count(*) AS n FROM export GROUP BY hour, regime, weekday),
checks AS (
    SELECT 'negative_increment' AS "check", negative_increment AS n, total FROM stats
    UNION ALL SELECT 'null_refresh', null_refresh, total FROM stats
    UNION ALL SELECT 'uncovered_two_key', uncovered_two_key, total FROM stats
    UNION ALL SELECT 'weekend_rows', weekend_rows, total FROM stats
    UNION ALL SELECT 'hour_out_of_range', hour_out_of_range, total FROM stats
    UNION ALL SELECT 'thin_three_key', (SELECT count(*) FROM cells WHERE n < 5), 180
)
SELECT "check", CAST(n AS BIGINT) AS n, CAST(total AS BIGINT) AS total, n = 0 AS passed FROM checks
