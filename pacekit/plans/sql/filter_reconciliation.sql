-- Valid agreements per (source, day) before the agent join, after it, and after the filter.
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
),
base AS (
    SELECT a.source, CAST(a.issued_at AS DATE) AS day, a.agreement_id,
           EXISTS (SELECT 1 FROM agents g WHERE g.source = a.source AND g.agent_id = a.agent_id) AS joined,
           EXISTS (SELECT 1 FROM kept_rows k WHERE k.source = a.source AND k.agent_id = a.agent_id) AS kept
    FROM agreements a
    WHERE a.issued_at >= TIMESTAMP '2025-11-03 00:00:00' AND a.issued_at < TIMESTAMP '2026-05-09 00:00:00'
      AND a.status IN (1, 3, 12) AND a.installment = 0 AND hour(a.issued_at) BETWEEN 8 AND 19
)
SELECT source, day,
       count(DISTINCT agreement_id) AS all_n,
       count(DISTINCT CASE WHEN joined THEN agreement_id END) AS joined_n,
       count(DISTINCT CASE WHEN kept THEN agreement_id END) AS kept_n,
       count(DISTINCT agreement_id) - count(DISTINCT CASE WHEN kept THEN agreement_id END) AS gap
FROM base GROUP BY source, day
