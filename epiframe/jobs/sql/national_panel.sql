-- uses: campaign_doses, typed_admissions, typed_deaths
WITH given AS (
    SELECT ano AS run_year, state, year, month, count(*) AS doses FROM campaign_doses GROUP BY ALL
), admitted AS (
    SELECT ano AS run_year, uf AS state, year(event_date) AS year, month(event_date) AS month, count(*) AS cases
    FROM typed_admissions WHERE narrow GROUP BY ALL
), died AS (
    SELECT ano AS run_year, uf AS state, year(event_date) AS year, month(event_date) AS month, count(*) AS cases
    FROM typed_deaths WHERE narrow GROUP BY ALL
)
SELECT given.*, coalesce(admitted.cases, 0) AS admissions, coalesce(died.cases, 0) AS deaths
FROM given
LEFT JOIN admitted USING (run_year, state, year, month)
LEFT JOIN died USING (run_year, state, year, month)
