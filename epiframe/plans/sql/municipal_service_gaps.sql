-- uses: campaign_doses, campaign_days
WITH calendar AS (
    SELECT co_municipio AS municipality, uf AS state, unnest((SELECT list(day) FROM campaign_days)) AS dose_date
    FROM municipalities
), silent AS (
    SELECT *, dose_date - row_number() OVER (PARTITION BY municipality ORDER BY dose_date)::INTEGER AS stretch
    FROM calendar ANTI JOIN campaign_doses USING (municipality, dose_date)
)
SELECT municipality, state, min(dose_date) AS first_day, max(dose_date) AS last_day, count(*)::INTEGER AS days
FROM silent
GROUP BY municipality, state, stretch
HAVING count(*) >= 28
