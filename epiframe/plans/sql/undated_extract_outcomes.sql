-- uses: typed_admissions, typed_deaths
WITH records AS (
    SELECT 'admissions' AS register, ano, uf, narrow, event_date, sp_dtinter AS date_text FROM typed_admissions
    UNION ALL SELECT 'deaths', ano, uf, narrow, event_date, dtobito FROM typed_deaths
), marked AS (
    SELECT *, count(date_text) OVER (PARTITION BY register, ano, uf) = 0 AS undated FROM records
)
SELECT register, ano AS source_year, uf AS state,
       if(undated, TRY_CAST(ano AS INTEGER), year(event_date)::INTEGER) AS year,
       if(undated, 1, month(event_date)::INTEGER) AS month,
       undated, count(*) AS cases
FROM marked
WHERE narrow AND if(undated, regexp_full_match(ano, '[0-9]{4}'), event_date IS NOT NULL)
GROUP BY ALL
