-- uses: regional_doses
SELECT region, year, month, count(*) AS doses,
       row_number() OVER (ORDER BY region NULLS FIRST, year NULLS FIRST, month)::INTEGER AS pos
FROM regional_doses
GROUP BY region, year, month
