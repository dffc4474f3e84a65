-- uses: campaign_doses
SELECT state, year, month, count(*) AS doses,
       row_number() OVER (ORDER BY state NULLS FIRST, year NULLS FIRST, month)::INTEGER AS pos
FROM campaign_doses
GROUP BY state, year, month
