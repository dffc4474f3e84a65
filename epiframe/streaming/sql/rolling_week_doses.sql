-- uses: campaign_doses
WITH windows AS (
    SELECT source_state, dose_date - unnest(range(7))::INTEGER AS first_day,
           dt_entrada_rnds::DATE - dose_date > 30 AS late
    FROM campaign_doses
    WHERE dose_date IS NOT NULL
)
SELECT source_state, first_day, first_day + 6 AS last_day,
       count(*) FILTER (late IS NOT TRUE) AS timely_doses, count(*) FILTER (late) AS late_doses
FROM windows
GROUP BY source_state, first_day
