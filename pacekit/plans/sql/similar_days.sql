-- The five earlier days of each source that began most like 2026-05-08.
WITH panel AS (
${build_panel}
),
regimes AS (
${current_regime}
),
mornings AS (
    SELECT p.source, p.day, p.day_total, p.cum_count AS early,
           coalesce(CASE WHEN p.day = DATE '2026-05-08' THEN r.days_since_refresh ELSE p.days_since_refresh END, 30) AS age,
           sin(2 * pi() * (p.weekday - 2) / 5) AS s, cos(2 * pi() * (p.weekday - 2) / 5) AS c
    FROM panel p JOIN regimes r ON r.source = p.source WHERE p.hour = 9
),
past AS (SELECT * FROM mornings WHERE day < DATE '2026-05-08'),
spread AS (
    SELECT source, coalesce(nullif(stddev_pop(early), 0), 1) AS early, coalesce(nullif(stddev_pop(age), 0), 1) AS age,
           coalesce(nullif(stddev_pop(s), 0), 1) AS s, coalesce(nullif(stddev_pop(c), 0), 1) AS c
    FROM past GROUP BY source
),
apart AS (
    SELECT p.source, p.day, p.early, p.day_total,
           round(((p.age - t.age) / w.age) ** 2 + ((p.s - t.s) / w.s) ** 2 + ((p.c - t.c) / w.c) ** 2 + ((p.early - t.early) / w.early) ** 2, 9) AS d2
    FROM past p JOIN spread w ON w.source = p.source JOIN mornings t ON t.source = p.source AND t.day = DATE '2026-05-08'
)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY d2, day) AS INTEGER) AS rank, day AS similar_day, d2, early AS early_total, day_total
FROM apart QUALIFY rank <= 5
