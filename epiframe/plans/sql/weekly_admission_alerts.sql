-- uses: typed_admissions
WITH calendar AS (
    SELECT uf AS state, DATE '2025-05-04' + 7 * unnest(range(-8, 56))::INTEGER AS week_start FROM states
), weeks AS (
    SELECT state, week_start, count(*) FILTER (narrow) AS admissions
    FROM calendar LEFT JOIN typed_admissions ON uf = state AND event_date BETWEEN week_start AND week_start + 6
    GROUP BY ALL
)
SELECT *, avg(admissions) OVER baseline AS baseline_mean, stddev_samp(admissions) OVER baseline AS baseline_sd,
       admissions >= 5 AND admissions > baseline_mean + 2 * baseline_sd + 1e-9 AS alert
FROM weeks
WINDOW baseline AS (PARTITION BY state ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
QUALIFY week_start >= DATE '2025-05-04'
