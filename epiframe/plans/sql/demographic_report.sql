-- uses: campaign_doses, doses_by_age_band, doses_by_race_code
WITH counts AS (
    SELECT 'age_band' AS dimension, age_band AS code, age_band AS label, doses, band_order FROM doses_by_age_band
    UNION ALL SELECT 'sex', sex, sex, count(*), NULL FROM campaign_doses GROUP BY sex
    UNION ALL SELECT 'race', race_code, race, doses, NULL FROM doses_by_race_code
)
SELECT dimension, code, label, doses, doses / (SELECT count(*) FROM campaign_doses) AS share, band_order FROM counts
