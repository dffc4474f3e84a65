-- uses: campaign_doses
WITH cohort AS (
    SELECT min(period) AS first_period, arg_max(age_band, age) FILTER (year = 2025) AS age_band,
           max(year) = 2026 AS came_back
    FROM campaign_doses
    WHERE co_paciente IS NOT NULL
    GROUP BY co_paciente
    HAVING min(year) = 2025
)
SELECT first_period, age_band, count(*) AS people, count(*) FILTER (came_back) AS returned,
       returned / people AS retention
FROM cohort
GROUP BY first_period, age_band
