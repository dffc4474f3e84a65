-- uses: campaign_doses, typed_stays, typed_deaths, age_bands
WITH given AS (
    SELECT state, age_band, count(*) AS doses FROM campaign_doses WHERE state IS NOT NULL GROUP BY ALL
), admitted AS (
    SELECT uf AS state, age_band, count(DISTINCT n_aih) AS cases
    FROM typed_stays JOIN age_bands ON age BETWEEN youngest AND oldest WHERE narrow AND in_period GROUP BY ALL
), died AS (
    SELECT uf AS state, age_band, count(DISTINCT numerodo) AS cases
    FROM typed_deaths JOIN age_bands ON age BETWEEN youngest AND oldest WHERE narrow AND in_period GROUP BY ALL
)
SELECT given.*, coalesce(admitted.cases, 0) AS stays, coalesce(died.cases, 0) AS deaths
FROM given LEFT JOIN admitted USING (state, age_band) LEFT JOIN died USING (state, age_band)
