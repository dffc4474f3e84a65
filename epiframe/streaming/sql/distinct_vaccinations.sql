-- uses: campaign_doses
SELECT DISTINCT co_paciente, dose_date, source_state
FROM campaign_doses
WHERE co_paciente IS NOT NULL AND dose_date IS NOT NULL
