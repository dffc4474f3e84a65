-- uses: campaign_doses
SELECT age_band, count(*) AS doses,
       list_position(['0-4', '5-11', '12-17', '18-29', '30-39', '40-49', '50-59', '60+'], age_band) AS band_order,
       row_number() OVER (ORDER BY age_band)::INTEGER AS pos
FROM campaign_doses
GROUP BY age_band
