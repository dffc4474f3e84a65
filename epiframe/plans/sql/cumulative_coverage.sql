-- uses: campaign_doses, campaign_days
WITH calendar AS (
    SELECT uf AS state, populacao, unnest((SELECT list(day) FROM campaign_days)) AS dose_date FROM states
), days AS (
    SELECT state, dose_date, populacao, count(age) AS doses
    FROM calendar LEFT JOIN campaign_doses USING (state, dose_date)
    GROUP BY ALL
)
SELECT state, dose_date, doses,
       avg(doses) OVER (PARTITION BY state ORDER BY dose_date ROWS 6 PRECEDING) AS avg_7d,
       sum(doses) OVER (PARTITION BY state ORDER BY dose_date)::BIGINT AS cumulative_doses,
       if(populacao > 0, cumulative_doses / populacao * 100, NULL) AS cumulative_pct
FROM days
