-- uses: campaign_doses
SELECT state, count(*) AS doses, row_number() OVER (ORDER BY state NULLS FIRST)::INTEGER AS pos
FROM campaign_doses
GROUP BY state
