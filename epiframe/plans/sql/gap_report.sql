-- uses: panel_by_state
WITH normed AS (
    SELECT state, doses, admissions,
           CASE WHEN max(admissions) OVER () > 0 THEN doses / max(doses) OVER () END AS doses_norm,
           admissions / nullif(max(admissions) OVER (), 0) AS admissions_norm
    FROM panel_by_state
)
SELECT *, coalesce((1 - doses_norm) * admissions_norm, 0) AS gap_score,
       row_number() OVER (ORDER BY gap_score DESC, state)::INTEGER AS pos
FROM normed
