-- uses: campaign_doses
SELECT state, source_state, count(*) AS doses,
       count(*) / sum(count(*)) OVER (PARTITION BY state) AS share_of_residents,
       count(*) / sum(count(*)) OVER (PARTITION BY source_state) AS share_of_source
FROM campaign_doses
GROUP BY state, source_state
