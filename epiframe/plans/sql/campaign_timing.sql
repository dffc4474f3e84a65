-- uses: campaign_doses, typed_admissions
WITH days AS (
    SELECT uf AS state, year(event_date)::INTEGER AS year, event_date, count(*) AS cases
    FROM typed_admissions
    WHERE narrow AND in_period
    GROUP BY ALL
), peaks AS (
    SELECT state, year, own.event_date AS peak_day, sum(other.cases)::BIGINT AS admissions,
           sum(other.cases) FILTER (abs(other.event_date - own.event_date) <= 14) AS nearby
    FROM days own JOIN days other USING (state, year)
    GROUP BY state, year, own.event_date
    QUALIFY row_number() OVER (PARTITION BY state, year ORDER BY nearby DESC, peak_day) = 1
)
SELECT state, year, peak_day, count(dose_date) AS doses, admissions,
       count(*) FILTER (dose_date + 14 <= peak_day) AS doses_in_time,
       doses_in_time / nullif(doses, 0) * 100 AS in_time_pct
FROM peaks LEFT JOIN campaign_doses USING (state, year)
GROUP BY state, year, peak_day, admissions
