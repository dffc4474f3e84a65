-- uses: campaign_doses
WITH starts AS (
    SELECT co_paciente, dose_date, source_state, period
    FROM campaign_doses
    WHERE co_dose_vacina = '1' AND co_paciente IS NOT NULL AND dose_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY co_paciente ORDER BY dose_date, source_state) = 1
), series AS (
    SELECT *, EXISTS (SELECT 1 FROM campaign_doses d
                      WHERE d.co_paciente = starts.co_paciente AND d.co_dose_vacina = '2'
                        AND d.dose_date - starts.dose_date BETWEEN 28 AND 90) AS is_complete
    FROM starts
    WHERE dose_date + 90 <= DATE '2026-05-31'
)
SELECT source_state, period, count(*) AS started, count(*) FILTER (is_complete) AS completed,
       (started - completed) / started * 100 AS dropout_pct
FROM series
GROUP BY source_state, period
