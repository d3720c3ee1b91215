-- Each challenger day-close projection (two regimes, weekday key, automatic mode) against the (hour, regime) baseline on the holdout days.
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
train AS (SELECT * FROM split WHERE role = 'train'),
shared AS (
    SELECT *, CASE WHEN regime IN ('post_refresh', 'absorption') THEN 'recent' ELSE 'steady' END AS merged
    FROM train WHERE cum_share IS NOT NULL
),
s_hr AS (SELECT hour, regime, median(cum_share) AS share FROM shared GROUP BY hour, regime),
s_hm AS (SELECT hour, merged, median(cum_share) AS share FROM shared GROUP BY hour, merged),
s_hrw AS (SELECT hour, regime, weekday, median(cum_share) AS share FROM shared GROUP BY hour, regime, weekday),
s_h AS (SELECT hour, median(cum_share) AS share FROM shared GROUP BY hour),
mode AS (
    SELECT CASE WHEN (SELECT count(DISTINCT day) FROM train) < 30
                  OR (SELECT min(days_since_refresh) FROM train WHERE day = (SELECT max(day) FROM train)) < 16
                THEN 'hour' ELSE 'regime' END AS mode
),
preds AS (
    SELECT t.source, t.day, t.hour, t.day_total AS actual,
           CASE WHEN hr.share > 0 THEN t.cum_count / hr.share END AS base,
           CASE WHEN hm.share > 0 THEN t.cum_count / hm.share END AS two_regimes,
           CASE WHEN hrw.share > 0 THEN t.cum_count / hrw.share WHEN hr.share > 0 THEN t.cum_count / hr.share END AS weekday,
           CASE WHEN m.mode = 'hour' THEN (CASE WHEN h.share > 0 THEN t.cum_count / h.share END)
                ELSE (CASE WHEN hr.share > 0 THEN t.cum_count / hr.share END) END AS auto
    FROM split t
    CROSS JOIN mode m
    LEFT JOIN s_hr hr ON hr.hour = t.hour AND hr.regime IS NOT DISTINCT FROM t.regime
    LEFT JOIN s_hm hm ON hm.hour = t.hour
         AND hm.merged = CASE WHEN t.regime IN ('post_refresh', 'absorption') THEN 'recent' ELSE 'steady' END
    LEFT JOIN s_hrw hrw ON hrw.hour = t.hour AND hrw.regime IS NOT DISTINCT FROM t.regime AND hrw.weekday IS NOT DISTINCT FROM t.weekday
    LEFT JOIN s_h h ON h.hour = t.hour
    WHERE t.role = 'test'
),
long AS (
    SELECT actual, base,
           unnest(['two_regimes', 'weekday', 'auto']) AS challenger,
           unnest([two_regimes, weekday, auto]) AS chal
    FROM preds
),
paired AS (
    SELECT challenger, abs(base - actual) AS err_base, abs(chal - actual) AS err_chal,
           abs(base - actual) / CASE WHEN actual < 1 THEN 1 ELSE actual END AS rel_base,
           abs(chal - actual) / CASE WHEN actual < 1 THEN 1 ELSE actual END AS rel_chal
    FROM long WHERE actual IS NOT NULL AND base IS NOT NULL AND chal IS NOT NULL
),
summary AS (
    SELECT c.challenger, avg(err_base) AS mae_base, avg(err_chal) AS mae_chal,
           100.0 * (avg(rel_chal) - avg(rel_base)) AS mape_diff, count(p.err_base) AS n
    FROM (VALUES ('two_regimes'), ('weekday'), ('auto')) c(challenger) LEFT JOIN paired p USING (challenger)
    GROUP BY c.challenger
)
SELECT challenger, mae_base, mae_chal, mae_chal - mae_base AS diff,
       CASE WHEN mae_base <> 0 THEN 100.0 * (mae_chal - mae_base) / mae_base END AS delta_pct, mape_diff, n
FROM summary
