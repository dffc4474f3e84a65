-- uses: doses_by_state_month, admissions_by_state_month, deaths_by_state_month
SELECT state, year, month, g.doses, coalesce(a.admissions, 0) AS admissions, coalesce(d.deaths, 0) AS deaths
FROM doses_by_state_month g
LEFT JOIN admissions_by_state_month a USING (state, year, month)
LEFT JOIN deaths_by_state_month d USING (state, year, month)
