-- uses: campaign_doses
SELECT race_code,
       CASE race_code WHEN '1' THEN 'Branca' WHEN '2' THEN 'Preta' WHEN '3' THEN 'Amarela' WHEN '4' THEN 'Parda'
                      WHEN '5' THEN 'Indígena' WHEN '99' THEN 'Sem info' ELSE 'Outros' END AS race,
       count(*) AS doses
FROM campaign_doses
GROUP BY race_code
