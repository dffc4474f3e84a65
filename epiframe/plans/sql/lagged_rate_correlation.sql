-- uses: complete_rate_panel
WITH wanted AS (
    SELECT outcome, unnest([0, 1, 2, 3]) AS lag_months FROM (VALUES ('admissions'), ('deaths')) AS outcomes(outcome)
), points AS (
    SELECT unnest(['admissions', 'deaths']) AS outcome,
           datediff('month', (given.period || '-01')::DATE, (later.period || '-01')::DATE)::INTEGER AS lag_months,
           given.doses_per_100k AS x, unnest([later.admissions_per_100k, later.deaths_per_100k]) AS y
    FROM complete_rate_panel given JOIN complete_rate_panel later USING (state)
)
SELECT outcome, lag_months, count(x + y) AS pairs,
       if(pairs >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS r
FROM wanted LEFT JOIN points USING (outcome, lag_months)
GROUP BY outcome, lag_months
