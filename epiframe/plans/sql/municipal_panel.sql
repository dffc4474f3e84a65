-- uses: campaign_events
SELECT municipality, period, count(*) FILTER (event = 'dose') AS doses,
       count(*) FILTER (event = 'admission') AS admissions, count(*) FILTER (event = 'death') AS deaths
FROM campaign_events
GROUP BY ALL
