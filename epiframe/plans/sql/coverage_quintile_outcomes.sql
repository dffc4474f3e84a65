-- uses: municipal_totals
WITH members AS (
    SELECT *,
           5 * (row_number() OVER (ORDER BY doses / population, municipality) - 1) // count(*) OVER () + 1 AS quintile
    FROM municipal_totals
)
SELECT quintile::INTEGER AS quintile, count(*) AS municipalities, sum(population)::BIGINT AS population,
       sum(doses)::BIGINT AS doses, sum(admissions)::BIGINT AS admissions, sum(deaths)::BIGINT AS deaths,
       sum(doses) / sum(population) * 100 AS coverage_pct,
       sum(admissions) / sum(population) * 100000 AS admissions_per_100k,
       sum(deaths) / sum(population) * 100000 AS deaths_per_100k
FROM members
GROUP BY quintile
