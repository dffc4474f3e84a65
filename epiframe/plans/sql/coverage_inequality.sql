-- The Gini coefficient as it is defined: the mean difference in coverage between two residents, over twice the mean.
-- uses: municipal_coverage
WITH places AS (
    SELECT state, population, doses, doses / population AS rate,
           sum(doses) OVER (PARTITION BY state) / sum(population) OVER (PARTITION BY state) AS state_rate
    FROM municipal_coverage
    WHERE population > 0
), differences AS (
    SELECT state, weighted_avg(abs(a.rate - b.rate), a.population * b.population) AS mean_difference
    FROM places a JOIN places b USING (state)
    GROUP BY state
)
SELECT state, count(*) AS municipalities, count(*) FILTER (doses = 0) AS without_doses, state_rate * 100 AS pct,
       mean_difference / nullif(2 * state_rate, 0) AS gini,
       sum(greatest(population * state_rate - doses, 0)) AS shortfall
FROM places JOIN differences USING (state)
GROUP BY state, state_rate, mean_difference
