-- uses: typed_admissions, typed_deaths
WITH cases AS (
    SELECT uf, event_date, narrow, false AS fatal FROM typed_admissions WHERE broad
    UNION ALL SELECT uf, event_date, narrow, true FROM typed_deaths WHERE broad
)
SELECT uf AS state, year(event_date)::INTEGER AS year, month(event_date)::INTEGER AS month,
       count(*) FILTER (NOT fatal) AS broad_admissions, count(*) FILTER (narrow AND NOT fatal) AS narrow_admissions,
       count(*) FILTER (fatal) AS broad_deaths, count(*) FILTER (narrow AND fatal) AS narrow_deaths
FROM cases
WHERE event_date IS NOT NULL
GROUP BY ALL
