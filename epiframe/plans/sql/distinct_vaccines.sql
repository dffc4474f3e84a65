-- uses: typed_doses
SELECT ds_vacina AS vaccine_name, row_number() OVER (ORDER BY ds_vacina)::INTEGER AS pos
FROM typed_doses
WHERE is_influenza
GROUP BY ds_vacina
