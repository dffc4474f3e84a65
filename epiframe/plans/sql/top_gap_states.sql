-- uses: state_burden, coverage_by_state
WITH scored AS (
    SELECT state, doses, admissions, per_100k,
           coalesce((1 - doses / max(doses) OVER ())
                    * (admissions / nullif(max(admissions) OVER (), 0)), 0) AS gap_score
    FROM state_burden JOIN coverage_by_state USING (state, doses)
)
SELECT *, row_number() OVER (ORDER BY gap_score DESC, state)::INTEGER AS pos FROM scored QUALIFY pos <= 10
