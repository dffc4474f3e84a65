-- uses: campaign_doses
SELECT age_band, state, count(*) AS doses, row_number() OVER (ORDER BY age_band, state NULLS FIRST)::INTEGER AS pos
FROM campaign_doses
GROUP BY age_band, state
