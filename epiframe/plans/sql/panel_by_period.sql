-- uses: national_panel
SELECT year, printf('%04d-%02d', year, month) AS period,
       sum(doses)::BIGINT AS doses, sum(admissions)::BIGINT AS admissions, sum(deaths)::BIGINT AS deaths
FROM national_panel
WHERE year IS NOT NULL
GROUP BY year, month
