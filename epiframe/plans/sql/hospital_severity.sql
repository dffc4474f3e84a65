-- uses: typed_stays, age_bands
WITH stays AS (
    SELECT if(bool_or(narrow), 'influenza', 'other') AS diagnosis, max(age) AS age,
           max(discharge_date - event_date) FILTER (discharge_date BETWEEN event_date AND DATE '2026-12-31') AS nights,
           max(uti_dias) > 0 AS intensive, bool_or(morte = 1) AS fatal
    FROM typed_stays
    WHERE broad
    GROUP BY n_aih
)
SELECT diagnosis, age_band, count(*) AS stays, count(*) FILTER (intensive) AS intensive_stays,
       count(*) FILTER (fatal) AS died, died / count(*) * 100 AS fatality_pct, avg(nights) AS mean_nights
FROM stays LEFT JOIN age_bands ON age BETWEEN youngest AND oldest
GROUP BY diagnosis, age_band
