-- uses: panel_by_state
WITH points AS (
    SELECT unnest(['admissions', 'deaths']) AS outcome, state, doses, unnest([admissions, deaths]) AS observed
    FROM panel_by_state
), lines AS (
    SELECT outcome, regr_slope(observed, doses) AS slope, regr_intercept(observed, doses) AS intercept,
           if(count(DISTINCT observed) > 1, pow(corr(observed, doses), 2), NULL) AS r2
    FROM points
    GROUP BY outcome
    HAVING count(DISTINCT doses) > 1
)
SELECT *, intercept + slope * doses AS fitted FROM points LEFT JOIN lines USING (outcome)
