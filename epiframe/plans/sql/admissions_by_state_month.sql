-- uses: typed_admissions
SELECT uf AS state, year(event_date)::INTEGER AS year, month(event_date)::INTEGER AS month, count(*) AS admissions
FROM typed_admissions
WHERE narrow AND event_date IS NOT NULL
GROUP BY ALL
