-- Every row of the dose register, parsed, with the two tests that decide whether it belongs to the campaign.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(dt_vacina[:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dt_vacina[:4] <> '0000'
                THEN TRY_CAST(dt_vacina[:10] AS DATE) END AS dose_date,
           CASE WHEN regexp_full_match(nu_idade_paciente, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                THEN TRY_CAST(nu_idade_paciente AS DOUBLE) END AS age_number
    FROM doses
)
SELECT *,
       dt_vacina BETWEEN '2025-05-01' AND '2026-05-31' AS in_period,
       upper(ds_vacina) LIKE '%INFLUENZA%' OR upper(ds_vacina) LIKE '%GRIPE%' AS is_influenza,
       ano AS source_year,
       uf AS source_state,
       sg_uf_paciente AS state,
       co_municipio_paciente AS municipality,
       tp_sexo_paciente AS sex,
       co_raca_cor_paciente AS race_code,
       coalesce(TRY_CAST(trunc(age_number) AS BIGINT), 0) AS age,
       CASE WHEN age < 5 THEN '0-4' WHEN age < 12 THEN '5-11' WHEN age < 18 THEN '12-17' WHEN age < 30 THEN '18-29'
            WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59' ELSE '60+' END AS age_band,
       year(dose_date)::INTEGER AS year,
       month(dose_date)::INTEGER AS month,
       strftime(dose_date, '%Y-%m') AS period
FROM parsed
