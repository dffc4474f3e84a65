-- uses: campaign_doses
SELECT state, age_band, count(*) AS doses, count(*) FILTER (upper(ds_vacina) LIKE '%HAEMOPHILUS%') AS excluded,
       count(*) - excluded AS remaining, excluded / count(*) AS excluded_share
FROM campaign_doses
GROUP BY state, age_band
