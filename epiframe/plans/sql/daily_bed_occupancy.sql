-- uses: typed_stays, campaign_days
SELECT uf AS state, day AS stay_date, count(DISTINCT n_aih) AS beds,
       count(DISTINCT n_aih) FILTER (narrow) AS influenza_beds
FROM typed_stays JOIN campaign_days ON day BETWEEN event_date AND discharge_date
WHERE broad
GROUP BY ALL
