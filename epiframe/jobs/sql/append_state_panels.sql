-- uses: campaign_doses, national_panel
WITH units AS (
    SELECT ano AS run_year, source_state, state, year, month, count(*) AS doses FROM campaign_doses GROUP BY ALL
)
SELECT u.*, coalesce(p.admissions, 0) AS admissions, coalesce(p.deaths, 0) AS deaths
FROM units u
LEFT JOIN national_panel p
       ON p.run_year = u.run_year AND p.state = u.state AND p.state = u.source_state
      AND p.year = u.year AND p.month = u.month
