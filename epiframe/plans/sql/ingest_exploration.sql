-- uses: typed_doses, typed_admissions, typed_deaths
WITH delivered AS (
    SELECT 'doses' AS register, ano, uf, is_influenza AS relevant, in_period AS usable FROM typed_doses
    UNION ALL SELECT 'admissions', ano, uf, narrow, event_date IS NOT NULL FROM typed_admissions
    UNION ALL SELECT 'deaths', ano, uf, narrow, event_date IS NOT NULL FROM typed_deaths
)
SELECT register, ano AS source_year, uf AS source_state, count(*) AS rows_read,
       count(*) FILTER (relevant) AS influenza_rows, count(*) FILTER (relevant AND usable) AS kept_rows
FROM delivered
GROUP BY ALL
