-- uses: doses_by_state
SELECT state, no_uf AS state_name, doses, populacao AS population,
       if(populacao > 0, doses / populacao * 100000, NULL) AS per_100k,
       if(populacao > 0, doses / populacao * 100, NULL) AS pct,
       row_number() OVER (ORDER BY per_100k DESC NULLS LAST, state)::INTEGER AS pos
FROM doses_by_state LEFT JOIN states ON uf = state
WHERE state IS NOT NULL
