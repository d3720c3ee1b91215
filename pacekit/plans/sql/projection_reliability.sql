-- Errors of the projected close by source and hour, replayed over the panel's last 30 days.
WITH panel AS (
${build_panel}
),
last_days AS (SELECT DISTINCT day FROM panel ORDER BY day DESC LIMIT 30),
shares AS (
    SELECT l.day, p.hour, p.regime, median(p.cum_share) AS share
    FROM last_days l JOIN panel p ON p.day < l.day GROUP BY l.day, p.hour, p.regime
),
errors AS (
    SELECT p.source, p.hour, p.day_total, CASE WHEN s.share > 0 THEN abs(p.cum_count / s.share - p.day_total) END AS error
    FROM panel p SEMI JOIN last_days l ON l.day = p.day
    LEFT JOIN shares s ON s.day = p.day AND s.hour = p.hour AND s.regime = p.regime
),
hours AS (
    SELECT source, hour, count(error) AS n, count(*) - count(error) AS missing, avg(error) AS mae,
           100 * avg(error / greatest(day_total, 1)) AS mape
    FROM errors GROUP BY source, hour
)
SELECT *, bool_and(coalesce(mape < 20, false)) OVER (PARTITION BY source ORDER BY hour DESC) AS reliable FROM hours
