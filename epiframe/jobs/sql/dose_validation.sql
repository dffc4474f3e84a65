-- uses: typed_doses
WITH checks AS (
    SELECT source_year, source_state,
           unnest(['date', 'folder', 'age', 'state', 'municipality', 'sex', 'race']) AS rule,
           unnest([dose_date IS NOT NULL,
                   dose_date IS NULL OR period = ano || '-' || mes,
                   age_number BETWEEN 0 AND 120,
                   state IN (SELECT uf FROM states),
                   municipality IN (SELECT co_municipio FROM municipalities),
                   sex IN ('F', 'M'),
                   race_code IN ('1', '2', '3', '4', '5', '99')]) AS passed
    FROM typed_doses
    WHERE is_influenza
)
SELECT source_year, source_state, rule, count(*) AS checked, count(*) FILTER (passed IS NOT TRUE) AS failed
FROM checks
GROUP BY ALL
