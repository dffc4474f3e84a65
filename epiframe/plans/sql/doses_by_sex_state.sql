-- uses: campaign_doses
SELECT sex, state, count(*) AS doses, row_number() OVER (ORDER BY sex NULLS FIRST, state NULLS FIRST)::INTEGER AS pos
FROM campaign_doses
GROUP BY sex, state
