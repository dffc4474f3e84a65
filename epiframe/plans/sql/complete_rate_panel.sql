-- uses: campaign_events, campaign_days
WITH calendar AS (
    SELECT uf AS state, if(populacao > 0, populacao, NULL) AS population,
           unnest((SELECT list(DISTINCT strftime(day, '%Y-%m')) FROM campaign_days)) AS period
    FROM states
)
SELECT state, period, count(*) FILTER (event = 'dose') AS doses, count(*) FILTER (event = 'admission') AS admissions,
       count(*) FILTER (event = 'death') AS deaths, doses / population * 100000 AS doses_per_100k,
       admissions / population * 100000 AS admissions_per_100k, deaths / population * 100000 AS deaths_per_100k
FROM calendar LEFT JOIN campaign_events USING (state, period)
GROUP BY state, period, population
