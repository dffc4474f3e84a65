-- uses: campaign_doses
WITH labelled AS (
    SELECT CASE race_code WHEN '1' THEN 'Branca' WHEN '2' THEN 'Preta' WHEN '3' THEN 'Amarela' WHEN '4' THEN 'Parda'
                          WHEN '5' THEN 'Indígena' ELSE 'Sem informação' END AS race
    FROM campaign_doses
)
SELECT race, count(*) AS doses, row_number() OVER (ORDER BY count(*) DESC, race)::INTEGER AS pos
FROM labelled
GROUP BY race
