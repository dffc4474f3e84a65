-- uses: regional_doses
WITH sorted AS (
    SELECT year, region, count(*) AS doses, list(age ORDER BY age) AS ages, median(age) AS median
    FROM regional_doses
    WHERE dose_date IS NOT NULL
    GROUP BY ALL
)
SELECT year, region, doses, ages[1] AS min_age, ages[floor((doses - 1) * 0.25 + 0.5)::BIGINT + 1] AS q1, median,
       ages[floor((doses - 1) * 0.75 + 0.5)::BIGINT + 1] AS q3, ages[-1] AS max_age
FROM sorted
