-- uses: campaign_doses
SELECT year, month, period, count(*) AS doses, row_number() OVER (ORDER BY period)::INTEGER AS pos
FROM campaign_doses
WHERE dose_date IS NOT NULL
GROUP BY year, month, period
