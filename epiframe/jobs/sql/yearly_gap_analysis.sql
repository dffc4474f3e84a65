-- uses: campaign_doses, typed_admissions
WITH given AS (
    SELECT ano AS run_year, state, count(*) AS doses FROM campaign_doses WHERE state IS NOT NULL GROUP BY ALL
), admitted AS (
    SELECT ano AS run_year, uf AS state, count(event_date) AS cases FROM typed_admissions WHERE narrow GROUP BY ALL
), normed AS (
    SELECT given.*, coalesce(cases, 0) AS admissions,
           CASE WHEN max(cases) OVER run > 0 THEN doses / max(doses) OVER run END AS doses_norm,
           coalesce(cases, 0) / nullif(max(cases) OVER run, 0) AS admissions_norm
    FROM given LEFT JOIN admitted USING (run_year, state)
    WINDOW run AS (PARTITION BY run_year)
)
SELECT *, coalesce((1 - doses_norm) * admissions_norm, 0) AS gap_score,
       row_number() OVER (PARTITION BY run_year ORDER BY gap_score DESC, state)::INTEGER AS pos
FROM normed
