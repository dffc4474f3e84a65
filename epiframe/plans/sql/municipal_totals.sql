-- uses: municipal_panel
SELECT co_municipio AS municipality, uf AS state, populacao AS population, populacao_60_mais AS elderly_population,
       coalesce(sum(p.doses), 0)::BIGINT AS doses, coalesce(sum(p.admissions), 0)::BIGINT AS admissions,
       coalesce(sum(p.deaths), 0)::BIGINT AS deaths
FROM municipalities LEFT JOIN municipal_panel p ON p.municipality = co_municipio
WHERE populacao > 0
GROUP BY co_municipio, uf, populacao, populacao_60_mais
