-- uses: prepare_doses
SELECT year, group_name, count(*) AS doses,
       row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, group_name NULLS LAST)::INTEGER AS pos
FROM prepare_doses
WHERE dose_date IS NOT NULL
GROUP BY year, group_name
QUALIFY pos <= 10
