-- Mean absolute error of each model over last-fold hours with at least one agreement.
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
),
n_days AS (SELECT count(DISTINCT day) AS n FROM features),
folds AS (SELECT CAST(f.range AS INTEGER) AS fold FROM range(1, 5) f),
fold_rows AS (
    SELECT fo.fold, fe.*, CASE WHEN fe.day_idx < d.n - (5 - fo.fold) * 10 THEN 'train' ELSE 'test' END AS role
    FROM features fe, folds fo, n_days d
    WHERE fe.day_idx < d.n - (5 - fo.fold) * 10 + 10
),
fit AS (
    SELECT fold, avg(hour) AS m1, stddev_pop(hour) AS s1, avg(days_since_refresh) AS m2, stddev_pop(days_since_refresh) AS s2,
           avg(weekday_sin) AS m3, stddev_pop(weekday_sin) AS s3, avg(weekday_cos) AS m4, stddev_pop(weekday_cos) AS s4,
           avg(cum_lag) AS m5, stddev_pop(cum_lag) AS s5, avg(source_flag) AS m6, stddev_pop(source_flag) AS s6,
           avg(early_total) AS m7, stddev_pop(early_total) AS s7, count(*) AS n_train
    FROM fold_rows WHERE role = 'train' GROUP BY fold
),
scaled AS (
    SELECT r.fold, r.source, r.day, r.hour, r.role, r.regime, r.band_count, f.n_train,
           (r.hour - m1) / CASE WHEN s1 = 0 THEN 1.0 ELSE s1 END AS z1,
           (r.days_since_refresh - m2) / CASE WHEN s2 = 0 THEN 1.0 ELSE s2 END AS z2,
           (r.weekday_sin - m3) / CASE WHEN s3 = 0 THEN 1.0 ELSE s3 END AS z3,
           (r.weekday_cos - m4) / CASE WHEN s4 = 0 THEN 1.0 ELSE s4 END AS z4,
           (r.cum_lag - m5) / CASE WHEN s5 = 0 THEN 1.0 ELSE s5 END AS z5,
           (r.source_flag - m6) / CASE WHEN s6 = 0 THEN 1.0 ELSE s6 END AS z6,
           (r.early_total - m7) / CASE WHEN s7 = 0 THEN 1.0 ELSE s7 END AS z7
    FROM fold_rows r JOIN fit f USING (fold)
),
pairs AS (
    SELECT q.fold, q.source AS q_source, q.day AS q_day, q.hour AS q_hour, t.source AS t_source, t.day AS t_day, t.hour AS t_hour,
           t.band_count AS t_band,
           round((q.z1 - t.z1) * (q.z1 - t.z1) + (q.z2 - t.z2) * (q.z2 - t.z2) + (q.z3 - t.z3) * (q.z3 - t.z3)
                 + (q.z4 - t.z4) * (q.z4 - t.z4) + (q.z5 - t.z5) * (q.z5 - t.z5) + (q.z6 - t.z6) * (q.z6 - t.z6)
                 + (q.z7 - t.z7) * (q.z7 - t.z7), 9) AS d2
    FROM scaled q JOIN scaled t ON q.fold = t.fold AND q.role = 'test' AND t.role = 'train'
),
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY fold, q_source, q_day, q_hour ORDER BY d2, t_source, t_day, t_hour) AS rank
    FROM pairs
),
ks AS (SELECT CAST(unnest([5, 7, 10, 15, 20]) AS INTEGER) AS k),
knn AS (
    SELECT n.fold, ks.k, n.q_source, n.q_day, n.q_hour, CAST(round_even(avg(n.t_band), 0) AS BIGINT) AS pred
    FROM nearest n JOIN ks ON n.rank <= ks.k
    GROUP BY n.fold, ks.k, n.q_source, n.q_day, n.q_hour
),
by_regime AS (
    SELECT fold, hour, regime, CAST(round_even(median(band_count), 0) AS BIGINT) AS m
    FROM fold_rows WHERE role = 'train' GROUP BY fold, hour, regime
),
by_hour AS (SELECT fold, hour, CAST(round_even(median(band_count), 0) AS BIGINT) AS m FROM fold_rows WHERE role = 'train' GROUP BY fold, hour),
preds AS (
    SELECT t.fold, ks.k, t.source, t.day, t.hour, t.regime, t.band_count AS actual,
           coalesce(br.m, bh.m, 0) AS baseline_pred,
           CASE WHEN t.n_train >= ks.k THEN kn.pred ELSE coalesce(br.m, bh.m, 0) END AS knn_pred
    FROM scaled t
    CROSS JOIN ks
    LEFT JOIN knn kn ON kn.fold = t.fold AND kn.k = ks.k AND kn.q_source IS NOT DISTINCT FROM t.source AND kn.q_day = t.day AND kn.q_hour = t.hour
    LEFT JOIN by_regime br ON br.fold = t.fold AND br.hour = t.hour AND br.regime IS NOT DISTINCT FROM t.regime
    LEFT JOIN by_hour bh ON bh.fold = t.fold AND bh.hour = t.hour
    WHERE t.role = 'test'
),
grid AS (
    SELECT fold, k, avg(abs(knn_pred - actual)) AS mae_knn, avg(abs(baseline_pred - actual)) AS mae_baseline, count(*) AS n
    FROM preds WHERE fold IN (1, 2, 3) GROUP BY fold, k
),
best AS (
    SELECT k AS best_k, avg(mae_knn) AS cv_mae FROM grid GROUP BY k ORDER BY cv_mae, k LIMIT 1
)
,
bt AS (SELECT p.fold, p.source, p.day, p.hour, p.regime, p.actual, p.knn_pred, p.baseline_pred FROM preds p JOIN best b ON p.k = b.best_k),
last AS (SELECT * FROM bt WHERE fold = 4)

, long AS (SELECT actual, unnest(['knn', 'baseline']) AS model, unnest([knn_pred, baseline_pred]) AS pred FROM last WHERE actual > 0)
SELECT model, avg(abs(pred - actual)) AS mae, count(*) AS n FROM long GROUP BY model
