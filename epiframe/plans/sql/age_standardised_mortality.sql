-- uses: typed_deaths, age_bands
WITH cases AS (
    SELECT uf, age_band
    FROM typed_deaths LEFT JOIN age_bands ON age BETWEEN youngest AND oldest
    WHERE broad AND in_period
), bands AS (
    SELECT uf, sum(populacao) AS residents,
           sum(residents) OVER (PARTITION BY faixa_etaria) / sum(residents) OVER () AS national_share,
           (SELECT count(*) FROM cases WHERE cases.uf = g.uf AND age_band = faixa_etaria) AS band_deaths
    FROM population_groups g
    GROUP BY uf, faixa_etaria
), totals AS (
    SELECT uf AS state, sum(residents)::BIGINT AS population,
           (SELECT count(*) FROM cases WHERE cases.uf = bands.uf) AS deaths,
           sum(if(residents > 0, band_deaths / residents * 100000 * national_share, 0)) AS standardised_per_100k
    FROM bands
    GROUP BY uf
)
SELECT state, population, deaths, if(population > 0, deaths / population * 100000, NULL) AS crude_per_100k,
       standardised_per_100k
FROM totals
