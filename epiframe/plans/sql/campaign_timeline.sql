-- uses: regional_doses
WITH months AS (
    SELECT year, period, region, count(*) AS doses FROM regional_doses WHERE dose_date IS NOT NULL GROUP BY ALL
), regions AS (
    SELECT year, region, sum(doses)::BIGINT AS region_doses,
           row_number() OVER (PARTITION BY year ORDER BY sum(doses) DESC, region NULLS LAST)::INTEGER AS region_pos
    FROM months
    GROUP BY year, region
)
SELECT m.*, region_doses, region_pos
FROM months m JOIN regions r ON r.year = m.year AND r.region IS NOT DISTINCT FROM m.region
