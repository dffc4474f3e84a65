-- uses: campaign_doses
SELECT year, age, count(*) AS doses, row_number() OVER (PARTITION BY year ORDER BY age)::INTEGER AS pos
FROM campaign_doses
WHERE dose_date IS NOT NULL
GROUP BY year, age
