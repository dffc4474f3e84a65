-- uses: campaign_doses
SELECT 'state' AS level, state AS label, year, count(*) AS doses
FROM campaign_doses WHERE dose_date IS NOT NULL AND state IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'period', period, year, count(*) FROM campaign_doses WHERE dose_date IS NOT NULL GROUP BY ALL
