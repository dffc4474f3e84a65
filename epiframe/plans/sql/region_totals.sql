-- uses: regional_doses
SELECT region, count(*) AS doses, row_number() OVER (ORDER BY count(*) DESC, region)::INTEGER AS pos
FROM regional_doses
WHERE region IS NOT NULL
GROUP BY region
