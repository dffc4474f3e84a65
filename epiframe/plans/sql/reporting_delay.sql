-- uses: campaign_doses
SELECT source_state, period, count(*) AS doses,
       count(*) FILTER (delay = 0) AS same_day,
       count(*) FILTER (delay BETWEEN 1 AND 7) AS within_7,
       count(*) FILTER (delay BETWEEN 8 AND 30) AS within_30,
       count(*) FILTER (delay > 30) AS over_30,
       count(*) FILTER (delay IS NULL OR delay < 0) AS unknown_delay,
       avg(delay) FILTER (delay >= 0) AS mean_delay
FROM (SELECT *, dt_entrada_rnds::DATE - dose_date AS delay FROM campaign_doses WHERE dose_date IS NOT NULL)
GROUP BY ALL
