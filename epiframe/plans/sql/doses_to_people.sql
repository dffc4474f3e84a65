-- uses: campaign_doses
WITH marked AS (
    SELECT *, upper(ds_vacina) LIKE '%HAEMOPHILUS%' AS other_vaccine,
           NOT other_vaccine AND co_paciente IS NOT NULL AND dose_date IS NOT NULL AS traceable
    FROM campaign_doses
), counts AS (
    SELECT state, count(*) AS doses, count(*) FILTER (other_vaccine) AS lookalike,
           count(*) FILTER (traceable) AS traced,
           count(DISTINCT (co_paciente, dose_date)) FILTER (traceable) AS vaccinations,
           count(DISTINCT co_paciente) FILTER (traceable) AS people
    FROM marked
    GROUP BY state
)
SELECT state, doses, lookalike, doses - lookalike - traced AS untraceable, traced - vaccinations AS same_day_repeats,
       vaccinations - people AS later_vaccinations, people
FROM counts
