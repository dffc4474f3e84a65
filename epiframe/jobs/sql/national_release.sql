-- uses: append_state_panels
WITH labelled AS (
    SELECT *, unnest(['total', 'year', 'period', 'state']) AS level,
           unnest(['all', printf('%04d', year), printf('%04d-%02d', year, month), state]) AS label
    FROM append_state_panels
    UNION ALL BY NAME
    SELECT 'total' AS level, 'all' AS label, 0 AS doses, 0 AS admissions, 0 AS deaths
), totals AS (
    SELECT level, label, sum(doses)::BIGINT AS doses, sum(admissions)::BIGINT AS admissions,
           sum(deaths)::BIGINT AS deaths
    FROM labelled
    WHERE label IS NOT NULL
    GROUP BY level, label
)
SELECT *, doses AS stored_doses,
       CASE WHEN level = 'state' THEN
           coalesce((1 - doses / max(doses) OVER own) * admissions / nullif(max(admissions) OVER own, 0), 0)
       END AS gap_score
FROM totals
WINDOW own AS (PARTITION BY level)
