-- uses: national_panel
WITH years AS (
    SELECT year, coalesce(sum(doses), 0)::BIGINT AS doses, count(DISTINCT state) AS states,
           coalesce(sum(admissions), 0)::BIGINT AS admissions, coalesce(sum(deaths), 0)::BIGINT AS deaths
    FROM (VALUES (2025), (2026)) AS wanted(year) LEFT JOIN national_panel USING (year)
    GROUP BY year
)
SELECT y.*, y.doses - earlier.doses AS doses_change, y.admissions - earlier.admissions AS admissions_change,
       y.deaths - earlier.deaths AS deaths_change
FROM years y LEFT JOIN years earlier ON earlier.year = y.year - 1
