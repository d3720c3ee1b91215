-- Distinct counted agreements per (source, clock hour) over every day of the table.
WITH ag AS (
    SELECT source, agent_id,
           upper(regexp_replace(agent_name, '^\s+|\s+$', '', 'g')) AS nm,
           upper(regexp_replace(agent_login, '^\s+|\s+$', '', 'g')) AS lg
    FROM agents
),
kept_rows AS (
    SELECT * FROM ag
    WHERE nm IS NOT NULL AND lg IS NOT NULL
      AND NOT EXISTS (
          SELECT 1 FROM exclusion_rules r
          WHERE r.active
            AND ((r.field = 'name' AND ((r.match = 'equals' AND nm = r.pattern)
                                     OR (r.match = 'prefix' AND starts_with(nm, r.pattern))))
              OR (r.field = 'login' AND ((r.match = 'equals' AND lg = r.pattern)
                                      OR (r.match = 'prefix' AND starts_with(lg, r.pattern))))))
)
SELECT a.source, date_trunc('hour', a.issued_at) AS hour_start, count(DISTINCT a.agreement_id) AS n
FROM agreements a
WHERE a.status IN (1, 3, 12) AND a.installment = 0 AND hour(a.issued_at) BETWEEN 8 AND 19
  AND EXISTS (SELECT 1 FROM kept_rows k WHERE k.source = a.source AND k.agent_id = a.agent_id)
GROUP BY 1, 2
