-- uses: campaign_doses
SELECT municipality, state, count(*) AS doses,
       row_number() OVER (ORDER BY count(*), municipality, state)::INTEGER AS pos
FROM campaign_doses
WHERE municipality IS NOT NULL AND state IS NOT NULL
GROUP BY municipality, state
QUALIFY pos <= 20
