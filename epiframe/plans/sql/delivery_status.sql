WITH delivered AS (
    SELECT 'doses' AS register, ano, uf, count(*) AS every, count(dt_vacina) AS dated FROM doses GROUP BY ALL
    UNION ALL SELECT 'admissions', ano, uf, count(*), count(sp_dtinter) FROM admissions GROUP BY ALL
    UNION ALL SELECT 'deaths', ano, uf, count(*), count(dtobito) FROM deaths GROUP BY ALL
), due AS (
    SELECT unnest(['doses', 'admissions', 'deaths']) AS register, *, true AS is_due
    FROM (SELECT unnest(['2025', '2026']) AS ano, uf FROM states)
)
SELECT register, ano AS source_year, uf AS source_state, coalesce(every, 0) AS rows_read,
       coalesce(dated, 0) AS rows_with_date,
       CASE WHEN every IS NULL THEN 'missing' WHEN dated = 0 THEN 'undated' WHEN is_due THEN 'delivered'
            ELSE 'unexpected' END AS status
FROM due FULL JOIN delivered USING (register, ano, uf)
