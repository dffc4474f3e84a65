-- uses: campaign_doses
WITH counts AS (
    SELECT co_municipio, m.uf, populacao, populacao_60_mais, count(age) AS doses, count(*) FILTER (age >= 60) AS elderly
    FROM municipalities m LEFT JOIN campaign_doses ON municipality = co_municipio
    GROUP BY ALL
)
SELECT co_municipio AS municipality, uf AS state, populacao AS population, doses, elderly AS elderly_doses,
       if(populacao > 0, doses / populacao * 100, NULL) AS pct,
       if(populacao_60_mais > 0, elderly / populacao_60_mais * 100, NULL) AS elderly_pct,
       row_number() OVER (PARTITION BY uf ORDER BY pct NULLS LAST, co_municipio)::INTEGER AS state_pos
FROM counts
