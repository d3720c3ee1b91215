-- Counted agreements of each source with one exclusion rule switched at a time, each counted anew.
WITH rules AS (SELECT DISTINCT * FROM exclusion_rules),
ag AS (
    SELECT DISTINCT source, agent_id, upper(regexp_replace(agent_name, '^\s+|\s+$', '', 'g')) AS nm,
           upper(regexp_replace(agent_login, '^\s+|\s+$', '', 'g')) AS lg
    FROM agents
),
hits AS (
    SELECT ag.*, r.rule_id, r.active FROM ag JOIN rules r
    ON CASE r.match WHEN 'equals' THEN CASE r.field WHEN 'name' THEN nm ELSE lg END = r.pattern
                    ELSE starts_with(CASE r.field WHEN 'name' THEN nm ELSE lg END, r.pattern) END
),
switches AS (SELECT -1 AS switched UNION ALL SELECT rule_id FROM rules),
stopped AS (
    SELECT DISTINCT s.switched, h.source, h.agent_id, h.nm, h.lg
    FROM switches s JOIN hits h ON h.active <> (h.rule_id = s.switched)
),
kept AS (
    SELECT DISTINCT s.switched, ag.source, ag.agent_id
    FROM switches s CROSS JOIN ag
    LEFT JOIN stopped x ON x.switched = s.switched AND x.source = ag.source AND x.agent_id = ag.agent_id AND x.nm = ag.nm AND x.lg = ag.lg
    WHERE ag.nm IS NOT NULL AND ag.lg IS NOT NULL AND x.switched IS NULL
),
totals AS (
    SELECT k.switched, a.source, count(DISTINCT (CAST(a.issued_at AS DATE), hour(a.issued_at), a.agreement_id)) AS n
    FROM agreements a JOIN kept k ON k.source = a.source AND k.agent_id = a.agent_id
    WHERE a.issued_at >= TIMESTAMP '2025-11-03 00:00:00' AND a.issued_at < TIMESTAMP '2026-05-09 00:00:00' AND isodow(a.issued_at) <= 5
      AND a.status IN (1, 3, 12) AND a.installment = 0 AND hour(a.issued_at) BETWEEN 8 AND 19
    GROUP BY k.switched, a.source
),
matched AS (SELECT rule_id, source, count(DISTINCT agent_id) AS n FROM hits GROUP BY rule_id, source)
SELECT r.rule_id, s.source, r.active, coalesce(m.n, 0) AS matched_agents, coalesce(t.n, 0) AS counted, coalesce(x.n, 0) AS switched,
       coalesce(x.n, 0) - coalesce(t.n, 0) AS change
FROM rules r CROSS JOIN (SELECT DISTINCT source FROM source_registry WHERE active) s
LEFT JOIN matched m ON m.rule_id = r.rule_id AND m.source = s.source
LEFT JOIN totals t ON t.switched = -1 AND t.source = s.source
LEFT JOIN totals x ON x.switched = r.rule_id AND x.source = s.source
