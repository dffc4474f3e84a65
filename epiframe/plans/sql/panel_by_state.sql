-- uses: national_panel
SELECT state, sum(doses)::BIGINT AS doses, sum(admissions)::BIGINT AS admissions, sum(deaths)::BIGINT AS deaths
FROM national_panel
WHERE state IS NOT NULL
GROUP BY state
