-- uses: typed_admissions, typed_stays
WITH billed AS (
    SELECT sp_naih AS n_aih, count(*) AS every, count(*) FILTER (narrow) AS cases FROM typed_admissions GROUP BY ALL
), summarised AS (
    SELECT n_aih, count(*) AS every, count(*) FILTER (narrow) AS cases FROM typed_stays GROUP BY ALL
)
SELECT n_aih, coalesce(b.every, 0) AS billing_lines, coalesce(s.every, 0) AS bills,
       coalesce(b.cases, 0) AS influenza_lines, coalesce(s.cases, 0) AS influenza_bills,
       CASE WHEN s.every IS NULL THEN 'lines_only' WHEN b.every IS NULL THEN 'stay_only'
            WHEN b.cases > 0 AND s.cases > 0 THEN 'agree' ELSE 'diagnosis_differs' END AS status
FROM billed b FULL JOIN summarised s USING (n_aih)
WHERE b.cases > 0 OR s.cases > 0
