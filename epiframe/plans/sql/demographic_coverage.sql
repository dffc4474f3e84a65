-- uses: campaign_doses
WITH counts AS (
    SELECT g.uf AS state, faixa_etaria AS age_band, sexo AS sex, populacao AS population, count(d.age) AS doses
    FROM population_groups g LEFT JOIN campaign_doses d ON d.state = g.uf AND d.age_band = faixa_etaria AND d.sex = sexo
    GROUP BY g.uf, faixa_etaria, sexo, populacao
), nation AS (
    SELECT age_band, sex, if(sum(population) > 0, sum(doses) / sum(population) * 100, NULL) AS national_pct
    FROM counts
    GROUP BY age_band, sex
)
SELECT counts.*, if(population > 0, doses / population * 100, NULL) AS pct, national_pct,
       pct / nullif(national_pct, 0) AS relative_uptake
FROM counts JOIN nation USING (age_band, sex)
