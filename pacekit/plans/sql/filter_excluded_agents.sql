-- Agents that pass the exclusion rules, with the number of kept rows per (source, agent_id).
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
SELECT source, agent_id, count(*) AS kept_rows FROM kept_rows GROUP BY source, agent_id
