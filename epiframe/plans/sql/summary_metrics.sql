-- uses: campaign_doses
SELECT count(*) AS doses,
       round_even(count(*) / 395, 0) AS doses_per_day,
       count(DISTINCT state) AS states,
       count(DISTINCT municipality) AS municipalities,
       round_even(10 * sum(age) / count(*), 0) / 10 AS mean_age,
       round_even(1000 * count(*) FILTER (sex = 'F') / nullif(count(*), 0), 0) / 10 AS pct_female,
       round_even(1000 * count(*) FILTER (sex = 'M') / nullif(count(*), 0), 0) / 10 AS pct_male
FROM campaign_doses
