-- uses: campaign_doses
SELECT co_paciente, count(*) AS doses, min(dose_date) AS first_date, max(dose_date) AS last_date,
       last(uf ORDER BY dose_date, uf) AS last_state
FROM campaign_doses
WHERE co_paciente IS NOT NULL AND dose_date IS NOT NULL
GROUP BY co_paciente
