-- uses: campaign_doses
SELECT co_paciente, dose_date, (row_number() OVER person)::INTEGER AS vaccination_number,
       (dose_date - lag(dose_date) OVER person)::INTEGER AS days_since_previous, days_since_previous < 28 AS too_soon
FROM (SELECT DISTINCT co_paciente, dose_date FROM campaign_doses
      WHERE co_paciente IS NOT NULL AND dose_date IS NOT NULL)
WINDOW person AS (PARTITION BY co_paciente ORDER BY dose_date)
QUALIFY vaccination_number > 1
