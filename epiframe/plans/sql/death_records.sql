-- uses: typed_deaths
SELECT ano AS source_year, uf AS state, numerodo, causabas AS icd_code, event_date, codmunres AS municipality, age,
       sexo AS sex
FROM typed_deaths
