-- Mean day totals after each bulk intake, by regime, and against the source's steady days.
WITH panel AS (
${build_panel}
),
intakes AS (
${refresh_days}
),
days AS (SELECT DISTINCT source, day, day_total, last_refresh_day, regime FROM panel),
steady AS (SELECT source, avg(day_total) AS usual FROM days WHERE regime = 'steady' GROUP BY source)
SELECT d.source, i.refresh_day, d.regime, any_value(i.max_new_clients) AS new_clients, count(*) AS n_days,
       avg(d.day_total) AS mean_total, avg(d.day_total) / nullif(any_value(s.usual), 0) AS lift
FROM days d JOIN intakes i ON i.source = d.source AND i.refresh_day = d.last_refresh_day LEFT JOIN steady s ON s.source = d.source
GROUP BY d.source, i.refresh_day, d.regime
