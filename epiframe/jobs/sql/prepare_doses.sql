-- uses: regional_doses
SELECT source_year, source_state, dose_date, ds_vacina AS vaccine_name,
       co_dose_vacina AS dose_code, ds_dose_vacina AS dose_name, state, municipality, sex, race_code, age,
       co_vacina_categoria_atendimento AS category_code, ds_vacina_categoria_atendimento AS category_name,
       co_vacina_grupo_atendimento AS group_code, ds_vacina_grupo_atendimento AS group_name,
       age_band, region, year, month, period
FROM regional_doses
