-- uses: campaign_doses
WITH placed AS (
    SELECT co_paciente, unnest(['municipality', 'state', 'region']) AS level,
           unnest([co_municipio, m.uf, regiao]) AS area
    FROM campaign_doses JOIN municipalities m ON co_municipio = municipality LEFT JOIN states s ON s.uf = m.uf
)
SELECT level, area, count(*) AS doses, count(DISTINCT co_paciente) AS people,
       count(*) - count(co_paciente) AS unidentified_doses
FROM placed
WHERE area IS NOT NULL
GROUP BY level, area
UNION ALL
SELECT 'country', 'all', count(*), count(DISTINCT co_paciente), count(*) - count(co_paciente) FROM campaign_doses
