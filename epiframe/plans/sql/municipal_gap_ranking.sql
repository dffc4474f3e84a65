-- uses: municipal_coverage, municipal_totals
WITH rates AS (
    SELECT municipality, state, c.doses, t.admissions,
           c.doses / population AS given, t.admissions / population AS admitted
    FROM municipal_coverage c JOIN municipal_totals t USING (municipality, state, population)
), scored AS (
    SELECT municipality, state, doses, admissions,
           (1 - given / nullif(max(given) OVER (), 0)) * (admitted / nullif(max(admitted) OVER (), 0)) AS score
    FROM rates
)
SELECT * EXCLUDE (score), coalesce(score, 0) AS gap_score,
       row_number() OVER (ORDER BY gap_score DESC, municipality)::INTEGER AS pos
FROM scored
