-- uses: campaign_doses
SELECT sex, count(*) AS doses, count(*) / (SELECT count(sex) FROM campaign_doses) AS share
FROM campaign_doses
WHERE sex IS NOT NULL
GROUP BY sex
