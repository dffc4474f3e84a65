-- uses: campaign_doses
SELECT state, age_band,
       count(*) FILTER (period = '2025-05') AS doses_2025,
       count(*) FILTER (period = '2026-05') AS doses_2026,
       doses_2026 - doses_2025 AS doses_change,
       doses_change / nullif(doses_2025, 0) * 100 AS change_pct
FROM campaign_doses
WHERE state IS NOT NULL AND period IN ('2025-05', '2026-05')
GROUP BY state, age_band
