-- uses: prepare_doses
SELECT source_state, state, region, municipality, dose_date, age, age_band, sex, race_code, group_name
FROM prepare_doses
WHERE source_state IN ('BA', 'MG', 'RJ', 'SP') AND region = 'Sudeste' AND age_band IN ('0-4', '60+') AND year = 2025
