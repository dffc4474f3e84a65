-- uses: regional_doses
SELECT grouping(source_state, region, age_band, year)::INTEGER AS rolled_up, source_state, region, age_band, year,
       count(*) AS doses, count(*) FILTER (sex = 'F') AS female_doses, avg(age) AS mean_age
FROM regional_doses
GROUP BY CUBE (source_state, region, age_band, year)
HAVING count(*) > 0
