-- uses: doses_by_state, admissions_by_state_month
SELECT state, doses, coalesce(sum(a.admissions), 0)::BIGINT AS admissions
FROM doses_by_state LEFT JOIN admissions_by_state_month a USING (state)
WHERE state IS NOT NULL
GROUP BY state, doses
